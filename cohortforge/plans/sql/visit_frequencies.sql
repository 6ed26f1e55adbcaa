-- One-way frequencies of five categorical columns of the deduplicated visits.
WITH v AS (
    SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
), l AS (
    SELECT 'sex' AS variable, CAST(nullif(sex, '') AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS num FROM v
    UNION ALL
    SELECT 'race' AS variable, CAST(race AS VARCHAR) AS value, CAST(race AS DOUBLE) AS num FROM v
    UNION ALL
    SELECT 'smoke' AS variable, CAST(nullif(smoke, '') AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS num FROM v
    UNION ALL
    SELECT 'smoke_curr' AS variable, CAST(nullif(smoke_curr, '') AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS num FROM v
    UNION ALL
    SELECT 'nondrinker' AS variable, CAST(nullif(nondrinker, '') AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS num FROM v
), c AS (
    SELECT variable, value, num, count(*) AS n FROM l GROUP BY variable, value, num
)
SELECT variable, value, n,
    CASE WHEN value IS NOT NULL THEN 100.0 * n / sum(n) FILTER (WHERE value IS NOT NULL) OVER (PARTITION BY variable) END AS percent,
    CASE WHEN value IS NOT NULL THEN CAST(sum(n) FILTER (WHERE value IS NOT NULL) OVER (PARTITION BY variable ORDER BY num ASC NULLS LAST, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS cum_n,
    CASE WHEN value IS NOT NULL THEN 100.0 * sum(n) FILTER (WHERE value IS NOT NULL) OVER (PARTITION BY variable ORDER BY num ASC NULLS LAST, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        / sum(n) FILTER (WHERE value IS NOT NULL) OVER (PARTITION BY variable) END AS cum_percent
FROM c
