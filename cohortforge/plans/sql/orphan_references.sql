-- References with no parent: variable domains and forms without a file, recordings without a
-- visit, epochs and events without a recording.
-- Standard JSON: a trailing comma before a closing bracket makes a body invalid.
WITH parsed AS (
    SELECT path, body, regexp_extract(path, '^(variables|domains|forms)/', 1) AS kind,
           regexp_replace(string_split(path, '/')[-1], '\.json$', '') AS file_name,
           CASE WHEN json_valid(body) AND NOT regexp_matches(body, ',\s*[\]}]') THEN CAST(body AS JSON) END AS doc
    FROM dict_files
), vars AS (
    SELECT path, regexp_extract(path, '^variables/(.*)/[^/]*$', 1) AS folder,
           json_extract_string(doc, '$.id') AS id, json_extract_string(doc, '$.display_name') AS display_name,
           json_extract_string(doc, '$.description') AS description, json_extract_string(doc, '$.type') AS type,
           json_extract_string(doc, '$.domain') AS domain, json_extract_string(doc, '$.units') AS units,
           json_extract_string(doc, '$.calculation') AS calculation,
           CAST(json_extract(doc, '$.labels') AS VARCHAR[]) AS labels,
           CAST(json_extract(doc, '$.forms') AS VARCHAR[]) AS forms,
           CAST(json_extract(doc, '$.commonly_used') AS BOOLEAN) AS commonly_used
    FROM parsed WHERE kind = 'variables' AND json_type(doc) = 'OBJECT'
), frms AS (
    SELECT path, file_name AS file_id, json_extract_string(doc, '$.id') AS id,
           json_extract_string(doc, '$.display_name') AS display_name,
           json_extract_string(doc, '$.code_book') AS code_book
    FROM parsed WHERE kind = 'forms' AND json_type(doc) = 'OBJECT'
), dom AS (SELECT file_name FROM parsed WHERE kind = 'domains'),
fm AS (SELECT file_name FROM parsed WHERE kind = 'forms'),
lf AS (SELECT unnest(forms) AS form FROM vars)
SELECT 'domain_exists' AS rule, domain AS value, count(*) AS n FROM vars
WHERE domain IS NOT NULL AND domain NOT IN (SELECT file_name FROM dom) GROUP BY domain
UNION ALL
SELECT 'form_exists', form, count(*) FROM lf WHERE form NOT IN (SELECT file_name FROM fm) GROUP BY form
UNION ALL
SELECT 'recording_visit', coalesce(CAST(subject_id AS VARCHAR), 'null') || '/' || coalesce(CAST(visit_no AS VARCHAR), 'null'), count(*)
FROM recordings r WHERE NOT EXISTS (SELECT 1 FROM visits v WHERE v.subject_id IS NOT DISTINCT FROM r.subject_id
                                                     AND v.visit_no IS NOT DISTINCT FROM r.visit_no)
GROUP BY subject_id, visit_no
UNION ALL
SELECT 'epoch_recording', CAST(recording_id AS VARCHAR), count(*) FROM sleep_epochs e
WHERE NOT EXISTS (SELECT 1 FROM recordings r WHERE r.recording_id = e.recording_id) GROUP BY recording_id
UNION ALL
SELECT 'event_recording', CAST(recording_id AS VARCHAR), count(*) FROM resp_events e
WHERE NOT EXISTS (SELECT 1 FROM recordings r WHERE r.recording_id = e.recording_id) GROUP BY recording_id
