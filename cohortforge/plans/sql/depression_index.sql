-- Depression index: 100 x score / 80.
SELECT row_ord, 100.0 * (CASE WHEN isnan(zung_score) THEN NULL ELSE zung_score END) / 80.0 AS zung_index FROM visits
