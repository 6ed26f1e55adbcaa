-- Alcoholic drinks per week: 0 for a non-drinker, else beer + liquor + wine skipping missing terms.
WITH v AS (SELECT row_ord, nullif(nondrinker, '') AS nondrinker, (CASE WHEN isnan(beer_week) THEN NULL ELSE beer_week END) AS b,
                  (CASE WHEN isnan(hard_week) THEN NULL ELSE hard_week END) AS h, (CASE WHEN isnan(wine_week) THEN NULL ELSE wine_week END) AS w FROM visits)
SELECT row_ord, CASE WHEN nondrinker = 'Y' THEN 0.0
                     WHEN coalesce(b, h, w) IS NOT NULL THEN coalesce(b, 0) + coalesce(h, 0) + coalesce(w, 0) END AS alcohol_wk
FROM v
