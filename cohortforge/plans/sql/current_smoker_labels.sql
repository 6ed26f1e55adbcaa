-- Current smoker label from the two smoking answers.
WITH v AS (SELECT row_ord, nullif(smoke, '') AS smoke, nullif(smoke_curr, '') AS smoke_curr FROM visits)
SELECT row_ord, smoke, smoke_curr,
    CASE WHEN smoke_curr = 'N' OR smoke = 'N' THEN 'no' WHEN smoke_curr = 'Y' THEN 'yes' END AS harm_current_smoker
FROM v
