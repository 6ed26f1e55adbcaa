-- Verbal learning total: sum of trials 1 to 5, NULL if any is missing.
SELECT row_ord, (CASE WHEN isnan(avlt1) THEN NULL ELSE avlt1 END) + (CASE WHEN isnan(avlt2) THEN NULL ELSE avlt2 END) + (CASE WHEN isnan(avlt3) THEN NULL ELSE avlt3 END)
              + (CASE WHEN isnan(avlt4) THEN NULL ELSE avlt4 END) + (CASE WHEN isnan(avlt5) THEN NULL ELSE avlt5 END) AS avltlearning
FROM visits
