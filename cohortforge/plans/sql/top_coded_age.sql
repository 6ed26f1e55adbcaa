-- Age above 89 becomes 90.
WITH v AS (SELECT row_ord, (CASE WHEN isnan(age) THEN NULL ELSE age END) AS age FROM visits)
SELECT row_ord, age, CASE WHEN age > 89 THEN 90.0 ELSE age END AS harm_age FROM v
