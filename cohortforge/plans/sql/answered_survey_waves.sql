-- Wave rows that are not equal, NULL matching NULL, to an all-missing wave row.
WITH w AS (
    SELECT subject_id, 'S1' AS harm_visit, (CASE WHEN isnan(q21_s1) THEN NULL ELSE q21_s1 END) AS harm_current_smoker, (CASE WHEN isnan(q23_s1) THEN NULL ELSE q23_s1 END) AS harm_age, (CASE WHEN isnan(q23a_s1) THEN NULL ELSE q23a_s1 END) AS harm_sex, (CASE WHEN isnan(q24a_s1) THEN NULL ELSE q24a_s1 END) AS height_feet, (CASE WHEN isnan(q24b_s1) THEN NULL ELSE q24b_s1 END) AS height_inches, (CASE WHEN isnan(q25_s1) THEN NULL ELSE q25_s1 END) AS weight_lbs FROM mailed_survey
    UNION ALL
    SELECT subject_id, 'S2', (CASE WHEN isnan(q22_s2) THEN NULL ELSE q22_s2 END), (CASE WHEN isnan(q25_s2) THEN NULL ELSE q25_s2 END), (CASE WHEN isnan(q25a_s2) THEN NULL ELSE q25a_s2 END), (CASE WHEN isnan(q26a_s2) THEN NULL ELSE q26a_s2 END), (CASE WHEN isnan(q26b_s2) THEN NULL ELSE q26b_s2 END), (CASE WHEN isnan(q27_s2) THEN NULL ELSE q27_s2 END) FROM mailed_survey
    UNION ALL
    SELECT subject_id, 'S3', (CASE WHEN isnan(q18_s3) THEN NULL ELSE q18_s3 END), (CASE WHEN isnan(q37a_s3) THEN NULL ELSE q37a_s3 END), (CASE WHEN isnan(q37b_s3) THEN NULL ELSE q37b_s3 END), (CASE WHEN isnan(q38a_s3) THEN NULL ELSE q38a_s3 END), (CASE WHEN isnan(q38b_s3) THEN NULL ELSE q38b_s3 END), (CASE WHEN isnan(q39_s3) THEN NULL ELSE q39_s3 END) FROM mailed_survey
), d AS (SELECT DISTINCT * FROM w)
SELECT subject_id AS harm_id, harm_visit, harm_current_smoker, harm_age, harm_sex, height_feet, height_inches, weight_lbs
FROM d
WHERE NOT (harm_current_smoker IS NULL AND harm_age IS NULL AND harm_sex IS NULL
           AND height_feet IS NULL AND height_inches IS NULL AND weight_lbs IS NULL)
