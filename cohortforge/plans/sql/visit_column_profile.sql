-- Profile of every visit extract column: position, Spark SQL type, rows, NULLs, NaNs and blanks.
SELECT 'subject_id' AS "column", 1 AS position, 'bigint' AS type, count(*) AS n_rows, count(*) FILTER (WHERE subject_id IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'visit_no' AS "column", 2 AS position, 'int' AS type, count(*) AS n_rows, count(*) FILTER (WHERE visit_no IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'row_ord' AS "column", 3 AS position, 'bigint' AS type, count(*) AS n_rows, count(*) FILTER (WHERE row_ord IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'loaded_at' AS "column", 4 AS position, 'timestamp' AS type, count(*) AS n_rows, count(*) FILTER (WHERE loaded_at IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'sex' AS "column", 5 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE sex IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE sex = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'race' AS "column", 6 AS position, 'int' AS type, count(*) AS n_rows, count(*) FILTER (WHERE race IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'smoke' AS "column", 7 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE smoke IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE smoke = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'smoke_curr' AS "column", 8 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE smoke_curr IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE smoke_curr = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'apnea_year' AS "column", 9 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE apnea_year IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE apnea_year = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'apnea_treatment_year' AS "column", 10 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE apnea_treatment_year IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE apnea_treatment_year = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'reproductive_surg_year' AS "column", 11 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE reproductive_surg_year IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE reproductive_surg_year = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'age' AS "column", 12 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE age IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(age)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'bmi' AS "column", 13 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE bmi IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(bmi)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'sbp_mean' AS "column", 14 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE sbp_mean IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(sbp_mean)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'dbp_mean' AS "column", 15 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE dbp_mean IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(dbp_mean)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'ahi' AS "column", 16 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE ahi IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(ahi)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'ahi3' AS "column", 17 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE ahi3 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(ahi3)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'tst' AS "column", 18 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE tst IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(tst)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'se' AS "column", 19 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE se IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(se)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'sleep_latency' AS "column", 20 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE sleep_latency IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(sleep_latency)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'rem_latency' AS "column", 21 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE rem_latency IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(rem_latency)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'waso' AS "column", 22 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE waso IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(waso)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'pcttststagen1' AS "column", 23 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE pcttststagen1 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(pcttststagen1)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'pcttststagen2' AS "column", 24 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE pcttststagen2 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(pcttststagen2)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'pcttststage34' AS "column", 25 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE pcttststage34 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(pcttststage34)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'pcttstrem' AS "column", 26 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE pcttstrem IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(pcttstrem)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'mean_desat_dur' AS "column", 27 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE mean_desat_dur IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(mean_desat_dur)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'ptstl90' AS "column", 28 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE ptstl90 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(ptstl90)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'avgo2sattst' AS "column", 29 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE avgo2sattst IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(avgo2sattst)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'minsao2tst' AS "column", 30 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE minsao2tst IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(minsao2tst)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'cups_coffee' AS "column", 31 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE cups_coffee IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(cups_coffee)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'cans_cola' AS "column", 32 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE cans_cola IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(cans_cola)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'nondrinker' AS "column", 33 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE nondrinker IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE nondrinker = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'beer_week' AS "column", 34 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE beer_week IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(beer_week)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'hard_week' AS "column", 35 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE hard_week IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(hard_week)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'wine_week' AS "column", 36 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE wine_week IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(wine_week)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'smoker' AS "column", 37 AS position, 'int' AS type, count(*) AS n_rows, count(*) FILTER (WHERE smoker IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'packs_week' AS "column", 38 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE packs_week IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(packs_week)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'smoke_years' AS "column", 39 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE smoke_years IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(smoke_years)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'zung_score' AS "column", 40 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE zung_score IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(zung_score)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'avlt1' AS "column", 41 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE avlt1 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(avlt1)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'avlt2' AS "column", 42 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE avlt2 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(avlt2)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'avlt3' AS "column", 43 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE avlt3 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(avlt3)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'avlt4' AS "column", 44 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE avlt4 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(avlt4)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'avlt5' AS "column", 45 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE avlt5 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(avlt5)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'avlt8' AS "column", 46 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE avlt8 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(avlt8)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'hip_girth1' AS "column", 47 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE hip_girth1 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(hip_girth1)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'hip_girth2' AS "column", 48 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE hip_girth2 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(hip_girth2)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'neck_girth1' AS "column", 49 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE neck_girth1 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(neck_girth1)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'neck_girth2' AS "column", 50 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE neck_girth2 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(neck_girth2)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'waist_girth1' AS "column", 51 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE waist_girth1 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(waist_girth1)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'waist_girth2' AS "column", 52 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE waist_girth2 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(waist_girth2)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'sbp1' AS "column", 53 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE sbp1 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(sbp1)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'dbp1' AS "column", 54 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE dbp1 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(dbp1)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'sbp2' AS "column", 55 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE sbp2 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(sbp2)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'dbp2' AS "column", 56 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE dbp2 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(dbp2)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'sbp3' AS "column", 57 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE sbp3 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(sbp3)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'dbp3' AS "column", 58 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE dbp3 IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(dbp3)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'heightcm' AS "column", 59 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE heightcm IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(heightcm)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'weightkg' AS "column", 60 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE weightkg IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(weightkg)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'pegdomscore' AS "column", 61 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE pegdomscore IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(pegdomscore)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'pegnonscore' AS "column", 62 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE pegnonscore IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(pegnonscore)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'period_regular' AS "column", 63 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE period_regular IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE period_regular = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'period_irregular' AS "column", 64 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE period_irregular IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE period_irregular = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'period_none' AS "column", 65 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE period_none IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE period_none = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'reproductive_surg' AS "column", 66 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE reproductive_surg IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE reproductive_surg = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'num_preg_report' AS "column", 67 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE num_preg_report IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(num_preg_report)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'psg_date' AS "column", 68 AS position, 'date' AS type, count(*) AS n_rows, count(*) FILTER (WHERE psg_date IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'last_period_date' AS "column", 69 AS position, 'date' AS type, count(*) AS n_rows, count(*) FILTER (WHERE last_period_date IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'diabetes_ynd' AS "column", 70 AS position, 'string' AS type, count(*) AS n_rows, count(*) FILTER (WHERE diabetes_ynd IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(count(*) FILTER (WHERE diabetes_ynd = '') AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'diabetes_year' AS "column", 71 AS position, 'int' AS type, count(*) AS n_rows, count(*) FILTER (WHERE diabetes_year IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'diabetes_years_ago' AS "column", 72 AS position, 'double' AS type, count(*) AS n_rows, count(*) FILTER (WHERE diabetes_years_ago IS NULL) AS n_null, CAST(count(*) FILTER (WHERE isnan(diabetes_years_ago)) AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
UNION ALL
SELECT 'vst_year' AS "column", 73 AS position, 'int' AS type, count(*) AS n_rows, count(*) FILTER (WHERE vst_year IS NULL) AS n_null, CAST(0 AS BIGINT) AS n_nan, CAST(0 AS BIGINT) AS n_blank FROM visits
