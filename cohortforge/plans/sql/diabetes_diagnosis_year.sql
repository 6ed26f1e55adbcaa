-- Diabetes diagnosis year: the year given, else visit year minus years ago, rounded.
SELECT row_ord, CAST(CASE WHEN diabetes_ynd = 'Y' THEN coalesce(diabetes_year,
    CAST(round(vst_year - (CASE WHEN isnan(diabetes_years_ago) THEN NULL ELSE diabetes_years_ago END)) AS INTEGER)) END AS INTEGER) AS diabetes_year2
FROM visits
