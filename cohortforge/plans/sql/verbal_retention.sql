-- Verbal retention: 100 x delayed recall / best of trials 1 to 5 (missing trials skipped).
WITH v AS (SELECT row_ord, (CASE WHEN isnan(avlt8) THEN NULL ELSE avlt8 END) AS d,
    greatest((CASE WHEN isnan(avlt1) THEN NULL ELSE avlt1 END), (CASE WHEN isnan(avlt2) THEN NULL ELSE avlt2 END), (CASE WHEN isnan(avlt3) THEN NULL ELSE avlt3 END),
             (CASE WHEN isnan(avlt4) THEN NULL ELSE avlt4 END), (CASE WHEN isnan(avlt5) THEN NULL ELSE avlt5 END)) AS m FROM visits)
SELECT row_ord, CASE WHEN m <> 0 THEN 100.0 * d / m END AS avltretention FROM v
