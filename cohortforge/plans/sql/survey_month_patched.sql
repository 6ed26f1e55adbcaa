-- Season answers of the month question become months 4, 7 and 10.
WITH s AS (SELECT subject_id, (CASE WHEN isnan(q17b_s1) THEN NULL ELSE q17b_s1 END) AS q FROM mailed_survey)
SELECT subject_id, CASE q WHEN 21 THEN 4.0 WHEN 22 THEN 7.0 WHEN 23 THEN 10.0 ELSE q END AS q17b_s1 FROM s
