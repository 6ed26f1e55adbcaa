-- Age above 89 flagged yes or no; missing age gives NULL.
WITH v AS (SELECT row_ord, (CASE WHEN isnan(age) THEN NULL ELSE age END) AS age FROM visits)
SELECT row_ord, age, CASE WHEN age > 89 THEN 'yes' WHEN age <= 89 THEN 'no' END AS harm_age_gt89 FROM v
