-- Covariates with empty strings as NULL, nothing trimmed.
SELECT * REPLACE (nullif(Insomnia_Dx, '') AS Insomnia_Dx, nullif(CPAP_Use, '') AS CPAP_Use,
                  nullif(Shift_Work, '') AS Shift_Work, nullif(Notes, '') AS Notes)
FROM covariates
