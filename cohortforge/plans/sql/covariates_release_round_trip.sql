-- Covariates written as a release CSV and read back: the blank-to-NULL table, values kept.
SELECT * REPLACE (nullif(Insomnia_Dx, '') AS Insomnia_Dx, nullif(CPAP_Use, '') AS CPAP_Use,
                  nullif(Shift_Work, '') AS Shift_Work, nullif(Notes, '') AS Notes)
FROM covariates
