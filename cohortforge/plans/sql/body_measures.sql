-- Metric BMI, waist-to-hip ratio of the girth means and pegboard total.
WITH v AS (SELECT row_ord, (CASE WHEN isnan(weightkg) THEN NULL ELSE weightkg END) AS wt, (CASE WHEN isnan(heightcm) THEN NULL ELSE heightcm END) AS ht,
    (CASE WHEN isnan(hip_girth1) THEN NULL ELSE hip_girth1 END) AS h1, (CASE WHEN isnan(hip_girth2) THEN NULL ELSE hip_girth2 END) AS h2,
    (CASE WHEN isnan(waist_girth1) THEN NULL ELSE waist_girth1 END) AS w1, (CASE WHEN isnan(waist_girth2) THEN NULL ELSE waist_girth2 END) AS w2,
    (CASE WHEN isnan(pegdomscore) THEN NULL ELSE pegdomscore END) AS pd, (CASE WHEN isnan(pegnonscore) THEN NULL ELSE pegnonscore END) AS pn FROM visits),
g AS (SELECT *, CASE WHEN h1 IS NULL THEN h2 WHEN h2 IS NULL THEN h1 ELSE (h1 + h2) / 2 END AS hip,
                CASE WHEN w1 IS NULL THEN w2 WHEN w2 IS NULL THEN w1 ELSE (w1 + w2) / 2 END AS waist FROM v)
SELECT row_ord, CASE WHEN ht > 0 THEN wt / ((ht / 100) * (ht / 100)) END AS bmi_metric,
       CASE WHEN hip <> 0 THEN waist / hip END AS waisthip, pd + pn AS pegsum
FROM g
