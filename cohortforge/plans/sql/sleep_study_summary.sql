-- Statistics of the fifteen sleep study measures of the deduplicated visits.
WITH v AS (
    SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
)
SELECT 'ahi' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(ahi) THEN NULL ELSE ahi END) AS x FROM v)
UNION ALL
SELECT 'ahi3' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(ahi3) THEN NULL ELSE ahi3 END) AS x FROM v)
UNION ALL
SELECT 'tst' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(tst) THEN NULL ELSE tst END) AS x FROM v)
UNION ALL
SELECT 'se' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(se) THEN NULL ELSE se END) AS x FROM v)
UNION ALL
SELECT 'sleep_latency' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(sleep_latency) THEN NULL ELSE sleep_latency END) AS x FROM v)
UNION ALL
SELECT 'rem_latency' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(rem_latency) THEN NULL ELSE rem_latency END) AS x FROM v)
UNION ALL
SELECT 'waso' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(waso) THEN NULL ELSE waso END) AS x FROM v)
UNION ALL
SELECT 'pcttststagen1' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(pcttststagen1) THEN NULL ELSE pcttststagen1 END) AS x FROM v)
UNION ALL
SELECT 'pcttststagen2' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(pcttststagen2) THEN NULL ELSE pcttststagen2 END) AS x FROM v)
UNION ALL
SELECT 'pcttststage34' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(pcttststage34) THEN NULL ELSE pcttststage34 END) AS x FROM v)
UNION ALL
SELECT 'pcttstrem' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(pcttstrem) THEN NULL ELSE pcttstrem END) AS x FROM v)
UNION ALL
SELECT 'mean_desat_dur' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(mean_desat_dur) THEN NULL ELSE mean_desat_dur END) AS x FROM v)
UNION ALL
SELECT 'ptstl90' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(ptstl90) THEN NULL ELSE ptstl90 END) AS x FROM v)
UNION ALL
SELECT 'avgo2sattst' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(avgo2sattst) THEN NULL ELSE avgo2sattst END) AS x FROM v)
UNION ALL
SELECT 'minsao2tst' AS variable, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max FROM (SELECT (CASE WHEN isnan(minsao2tst) THEN NULL ELSE minsao2tst END) AS x FROM v)
