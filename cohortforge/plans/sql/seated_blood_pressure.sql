-- Seated blood pressure: mean of the closest pair of readings (ties: the lower pair).
WITH r AS (
    SELECT row_ord, 'sbp' AS k, list_sort(list_filter([(CASE WHEN isnan(sbp1) THEN NULL ELSE sbp1 END), (CASE WHEN isnan(sbp2) THEN NULL ELSE sbp2 END), (CASE WHEN isnan(sbp3) THEN NULL ELSE sbp3 END)], lambda x: x IS NOT NULL)) AS l FROM visits
    UNION ALL
    SELECT row_ord, 'dbp', list_sort(list_filter([(CASE WHEN isnan(dbp1) THEN NULL ELSE dbp1 END), (CASE WHEN isnan(dbp2) THEN NULL ELSE dbp2 END), (CASE WHEN isnan(dbp3) THEN NULL ELSE dbp3 END)], lambda x: x IS NOT NULL)) FROM visits
), m AS (
    SELECT row_ord, k, CASE len(l) WHEN 0 THEN NULL WHEN 1 THEN l[1] WHEN 2 THEN (l[1] + l[2]) / 2
        ELSE CASE WHEN l[2] - l[1] <= l[3] - l[2] THEN (l[1] + l[2]) / 2 ELSE (l[2] + l[3]) / 2 END END AS v
    FROM r
)
SELECT row_ord, max(v) FILTER (WHERE k = 'sbp') AS sbp_mean2, max(v) FILTER (WHERE k = 'dbp') AS dbp_mean2
FROM m GROUP BY row_ord
