-- Smoking history: 0 never, 1 past, 2 current.
SELECT row_ord, CAST(CASE WHEN smoke = 'N' THEN 0 WHEN smoke_curr = 'N' THEN 1 WHEN smoke_curr = 'Y' THEN 2 END AS INTEGER) AS smoker_status
FROM visits
