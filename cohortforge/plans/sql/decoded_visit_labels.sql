-- Coded visit values with the display name of the first matching option of their domain.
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
), opts AS (
    SELECT path, file_name AS domain, position,
           json_extract_string(doc, '$[' || (position - 1) || '].value') AS value,
           json_extract_string(doc, '$[' || (position - 1) || '].display_name') AS display_name
    FROM (SELECT path, file_name, doc, unnest(range(1, CAST(json_array_length(doc) AS BIGINT) + 1)) AS position
          FROM parsed WHERE kind = 'domains' AND json_type(doc) = 'ARRAY')
), dfile AS (
    SELECT lower(file_name) AS domain_key, min(path) AS path FROM parsed
    WHERE kind = 'domains' AND json_type(doc) = 'ARRAY' GROUP BY lower(file_name)
), firstlab AS (
    SELECT d.domain_key, o.value, arg_min(o.display_name, o.position) AS label
    FROM opts o JOIN dfile d USING (path) GROUP BY d.domain_key, o.value
), v1 AS (
    SELECT * FROM vars WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY path) = 1
), coded AS (
    SELECT id, domain, lower(domain) AS domain_key FROM v1
    WHERE domain IS NOT NULL AND lower(domain) IN (SELECT domain_key FROM dfile)
), t AS (
    SELECT row_ord, CAST(COLUMNS(* EXCLUDE (row_ord)) AS VARCHAR) FROM visits
), l AS (
    SELECT * FROM t UNPIVOT INCLUDE NULLS (code FOR "column" IN (COLUMNS(* EXCLUDE (row_ord))))
)
SELECT l.row_ord, l."column", c.domain, nullif(l.code, '') AS code, f.label
FROM l JOIN coded c ON l."column" = c.id
LEFT JOIN firstlab f ON f.domain_key = c.domain_key AND f.value = nullif(l.code, '')
