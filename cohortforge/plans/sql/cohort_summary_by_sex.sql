-- Per harmonized sex label: visits, mean top-coded age and mean apnea index of deduplicated visits.
WITH v AS (
    SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
), h AS (
    SELECT CASE nullif(sex, '') WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' WHEN '.' THEN 'not reported' END AS harm_sex,
           CASE WHEN (CASE WHEN isnan(age) THEN NULL ELSE age END) > 89 THEN 90.0 ELSE (CASE WHEN isnan(age) THEN NULL ELSE age END) END AS harm_age,
           (CASE WHEN isnan(ahi) THEN NULL ELSE ahi END) AS ahi
    FROM v
)
SELECT harm_sex, count(*) AS n_visits, avg(harm_age) AS mean_age, avg(ahi) AS mean_ahi FROM h GROUP BY harm_sex
