-- Rows that the covariates and their release file, which holds no blank text, have a different number of times.
WITH source AS (SELECT * FROM covariates), release AS (
    SELECT * REPLACE (nullif(Insomnia_Dx, '') AS Insomnia_Dx, nullif(CPAP_Use, '') AS CPAP_Use,
                      nullif(Shift_Work, '') AS Shift_Work, nullif(Notes, '') AS Notes) FROM covariates
)
SELECT * EXCLUDE (side), count(*) FILTER (side = 'source') AS n_source, count(*) FILTER (side = 'release') AS n_release
FROM (SELECT *, 'source' AS side FROM source UNION ALL SELECT *, 'release' FROM release)
GROUP BY ALL HAVING n_source <> n_release
