-- The visit extract checked against the dictionary: undocumented columns, values of numeric or
-- integer variables that do not read as numbers (after trimming spaces) or are not whole for
-- integers, and values of choices variables outside their domain.  NaN counts as missing.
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
    SELECT path, file_name, json_extract_string(doc, '$[' || (position - 1) || '].value') AS value
    FROM (SELECT path, file_name, doc, unnest(range(1, CAST(json_array_length(doc) AS BIGINT) + 1)) AS position
          FROM parsed WHERE kind = 'domains' AND json_type(doc) = 'ARRAY')
), dfile AS (
    SELECT lower(file_name) AS domain_key, min(path) AS path FROM parsed
    WHERE kind = 'domains' AND json_type(doc) = 'ARRAY' GROUP BY lower(file_name)
), domain_values AS (
    SELECT d.domain_key, o.value FROM opts o JOIN dfile d USING (path) WHERE o.value IS NOT NULL
), v1 AS (
    SELECT * FROM vars WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY path) = 1
), cols AS (
    SELECT column_name, column_type FROM (DESCRIBE visits)
), t AS (
    SELECT row_ord, CAST(COLUMNS(* EXCLUDE (row_ord)) AS VARCHAR) FROM visits
), l AS (
    SELECT * FROM t UNPIVOT (val FOR col IN (COLUMNS(* EXCLUDE (row_ord))))
), typed AS (
    SELECT l.col, c.column_type, l.val,
           CASE WHEN c.column_type = 'DOUBLE' AND TRY_CAST(l.val AS DOUBLE) = floor(TRY_CAST(l.val AS DOUBLE))
                THEN CAST(CAST(TRY_CAST(l.val AS DOUBLE) AS BIGINT) AS VARCHAR) ELSE l.val END AS txt
    FROM l JOIN cols c ON c.column_name = l.col
    WHERE NOT (c.column_type = 'DOUBLE' AND isnan(TRY_CAST(l.val AS DOUBLE)))
), checked AS (
    SELECT
        CASE
            WHEN v1.type IN ('numeric', 'integer') AND (
                (typed.column_type = 'VARCHAR' AND NOT regexp_full_match(trim(typed.val), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
                OR (v1.type = 'integer' AND TRY_CAST(trim(typed.val) AS DOUBLE) <> floor(TRY_CAST(trim(typed.val) AS DOUBLE))))
                THEN 'uncastable'
            WHEN v1.type = 'choices' AND lower(v1.domain) IN (SELECT domain_key FROM dfile)
                 AND typed.txt NOT IN (SELECT value FROM domain_values d WHERE d.domain_key = lower(v1.domain))
                THEN 'out_of_domain'
        END AS rule,
        typed.col AS "column", typed.txt AS value
    FROM typed JOIN v1 ON v1.id = typed.col
)
SELECT 'undocumented' AS rule, column_name AS "column", CAST(NULL AS VARCHAR) AS value, CAST(0 AS BIGINT) AS n
FROM cols WHERE column_name NOT IN (SELECT id FROM v1)
UNION ALL
SELECT rule, "column", value, count(*) AS n FROM checked WHERE rule IS NOT NULL GROUP BY rule, "column", value
