-- Choices variables without a domain.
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
SELECT path, id, 'domain_specified' AS rule FROM vars WHERE type = 'choices' AND (domain IS NULL OR domain = '')
