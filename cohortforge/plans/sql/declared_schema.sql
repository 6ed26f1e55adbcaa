-- The Spark type each documented variable declares (first file per id); choices are integer
-- when their domain lists options that are all integer text.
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
), dfiles AS (
    SELECT lower(file_name) AS domain_key, arg_min(path, path) AS path,
           arg_min(CASE WHEN json_type(doc) = 'ARRAY' THEN CAST(json_array_length(doc) AS INTEGER) END, path) AS n_options
    FROM parsed WHERE kind = 'domains' GROUP BY lower(file_name)
), opts AS (
    SELECT path, json_extract_string(doc, '$[' || (position - 1) || '].value') AS value
    FROM (SELECT path, doc, unnest(range(1, CAST(json_array_length(doc) AS BIGINT) + 1)) AS position
          FROM parsed WHERE kind = 'domains' AND json_type(doc) = 'ARRAY')
), per_domain AS (
    SELECT d.domain_key, bool_and(coalesce(regexp_full_match(o.value, '-?[0-9]+'), FALSE)) AS all_int
    FROM opts o JOIN dfiles d USING (path) GROUP BY d.domain_key
), v1 AS (
    SELECT * FROM vars WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY path) = 1
)
SELECT v1.id, v1.type,
    CASE WHEN v1.type = 'numeric' THEN 'double' WHEN v1.type = 'integer' AND v1.id = 'age' THEN 'double'
         WHEN v1.type = 'integer' THEN 'int' WHEN v1.type = 'identifier' THEN 'bigint' WHEN v1.type = 'time' THEN 'int'
         WHEN v1.type = 'text' THEN 'string' WHEN v1.type = 'date' THEN 'date'
         WHEN v1.type = 'choices' THEN CASE WHEN coalesce(p.all_int, FALSE) THEN 'int' ELSE 'string' END END AS spark_type,
    CASE WHEN v1.type = 'choices' THEN d.domain_key IS NOT NULL END AS domain_found
FROM v1 LEFT JOIN dfiles d ON lower(v1.domain) = d.domain_key LEFT JOIN per_domain p ON p.domain_key = d.domain_key
