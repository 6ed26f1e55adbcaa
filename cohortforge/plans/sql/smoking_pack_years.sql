-- Pack-years: 0 for never-smokers, else packs per week times years smoked.
SELECT row_ord, CASE WHEN smoker = 0 THEN 0.0
                     ELSE (CASE WHEN isnan(packs_week) THEN NULL ELSE packs_week END) * (CASE WHEN isnan(smoke_years) THEN NULL ELSE smoke_years END) END AS pack_years
FROM visits
