-- The previous release's visit file, one row per data line; lines that do not fit carry their problem.
WITH lines AS (
    SELECT line_no, string_split(line, ',') AS cells FROM prior_release
    WHERE line NOT IN ('', 'subject_id,visit_no,sex,race,smoke,smoke_curr,age,bmi,sbp_mean,dbp_mean,ahi,tst,se,'
                           || 'sleep_latency,rem_latency,waso,pcttstrem,avgo2sattst,minsao2tst,vital_status')
), cells AS (
    SELECT line_no, unnest(cells) AS cell, unnest(range(1, len(cells) + 1)) AS pos FROM lines
), given AS (
    SELECT line_no, pos, trim(cell) AS cell FROM cells WHERE cell NOT IN ('', 'NA')
), bad AS (
    SELECT DISTINCT line_no FROM given
    WHERE CASE WHEN pos = 1 THEN NOT regexp_full_match(cell, '-?[0-9]+') OR TRY_CAST(cell AS BIGINT) IS NULL
               WHEN pos IN (2, 4) THEN NOT regexp_full_match(cell, '-?[0-9]+') OR TRY_CAST(cell AS INTEGER) IS NULL
               WHEN pos BETWEEN 7 AND 19 THEN NOT regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?') OR TRY_CAST(cell AS DOUBLE) IS NULL
               ELSE false END
), judged AS (
    SELECT line_no, cells, CASE WHEN len(cells) <> 20 THEN 'field_count' WHEN bad.line_no IS NOT NULL THEN 'bad_value' END AS problem
    FROM lines LEFT JOIN bad USING (line_no)
), c AS (
    SELECT line_no, problem, CASE WHEN problem IS NULL THEN cells END AS v FROM judged
)
SELECT line_no, problem, TRY_CAST(trim(v[1]) AS BIGINT) AS subject_id, TRY_CAST(trim(v[2]) AS INTEGER) AS visit_no,
       CASE WHEN v[3] NOT IN ('', 'NA') THEN v[3] END AS sex, TRY_CAST(trim(v[4]) AS INTEGER) AS race,
       CASE WHEN v[5] NOT IN ('', 'NA') THEN v[5] END AS smoke, CASE WHEN v[6] NOT IN ('', 'NA') THEN v[6] END AS smoke_curr,
       TRY_CAST(trim(v[7]) AS DOUBLE) AS age, TRY_CAST(trim(v[8]) AS DOUBLE) AS bmi,
       TRY_CAST(trim(v[9]) AS DOUBLE) AS sbp_mean, TRY_CAST(trim(v[10]) AS DOUBLE) AS dbp_mean,
       TRY_CAST(trim(v[11]) AS DOUBLE) AS ahi, TRY_CAST(trim(v[12]) AS DOUBLE) AS tst, TRY_CAST(trim(v[13]) AS DOUBLE) AS se,
       TRY_CAST(trim(v[14]) AS DOUBLE) AS sleep_latency, TRY_CAST(trim(v[15]) AS DOUBLE) AS rem_latency,
       TRY_CAST(trim(v[16]) AS DOUBLE) AS waso, TRY_CAST(trim(v[17]) AS DOUBLE) AS pcttstrem,
       TRY_CAST(trim(v[18]) AS DOUBLE) AS avgo2sattst, TRY_CAST(trim(v[19]) AS DOUBLE) AS minsao2tst,
       CASE WHEN v[20] NOT IN ('', 'NA') THEN v[20] END AS vital_status
FROM c
