-- Menopausal status codes 0, 1, 4, 2 from period answers and reproductive surgery.
SELECT row_ord, CAST(CASE WHEN period_regular = 'Y' THEN 0 WHEN period_irregular = 'Y' THEN 1
    WHEN period_none = 'Y' AND reproductive_surg = 'Y' THEN 4 WHEN period_none = 'Y' AND reproductive_surg = 'N' THEN 2
    END AS INTEGER) AS menopausal_status
FROM visits
