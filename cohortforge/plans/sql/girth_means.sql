-- Mean of the non-missing replicate girth readings.
WITH v AS (SELECT row_ord,
    (CASE WHEN isnan(hip_girth1) THEN NULL ELSE hip_girth1 END) AS h1, (CASE WHEN isnan(hip_girth2) THEN NULL ELSE hip_girth2 END) AS h2,
    (CASE WHEN isnan(neck_girth1) THEN NULL ELSE neck_girth1 END) AS n1, (CASE WHEN isnan(neck_girth2) THEN NULL ELSE neck_girth2 END) AS n2,
    (CASE WHEN isnan(waist_girth1) THEN NULL ELSE waist_girth1 END) AS w1, (CASE WHEN isnan(waist_girth2) THEN NULL ELSE waist_girth2 END) AS w2 FROM visits)
SELECT row_ord,
    CASE WHEN h1 IS NULL THEN h2 WHEN h2 IS NULL THEN h1 ELSE (h1 + h2) / 2 END AS hipgirthm,
    CASE WHEN n1 IS NULL THEN n2 WHEN n2 IS NULL THEN n1 ELSE (n1 + n2) / 2 END AS neckgirthm,
    CASE WHEN w1 IS NULL THEN w2 WHEN w2 IS NULL THEN w1 ELSE (w1 + w2) / 2 END AS waistgirthm
FROM v
