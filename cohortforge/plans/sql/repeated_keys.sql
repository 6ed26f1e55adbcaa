-- Keys used more than once: dictionary ids per kind, domain file names without case and
-- the keys of the cohort tables.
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
)
SELECT 'variable_unique' AS "check", id AS key, count(*) AS n FROM vars WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'form_unique', id, count(*) FROM frms WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'domain_unique', lower(file_name), count(*) FROM parsed WHERE kind = 'domains' GROUP BY lower(file_name) HAVING count(*) > 1
UNION ALL
SELECT 'covariate_key' AS "check", coalesce(CAST(subject_id AS VARCHAR), 'null') || '/' || coalesce(CAST(visit_no AS VARCHAR), 'null') AS key, count(*) AS n
FROM covariates GROUP BY subject_id, visit_no HAVING count(*) > 1
UNION ALL
SELECT 'survey_key', CAST(subject_id AS VARCHAR), count(*) FROM mailed_survey GROUP BY subject_id HAVING count(*) > 1
UNION ALL
SELECT 'recording_key', CAST(recording_id AS VARCHAR), count(*) FROM recordings GROUP BY recording_id HAVING count(*) > 1
UNION ALL
SELECT 'event_key', CAST(event_id AS VARCHAR), count(*) FROM resp_events GROUP BY event_id HAVING count(*) > 1
