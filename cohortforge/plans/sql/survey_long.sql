-- One (question, response) row per survey row and wave question; missing answers kept.
SELECT subject_id, question, (CASE WHEN isnan(response) THEN NULL ELSE response END) AS response
FROM (SELECT subject_id, q21_s1, q23_s1, q23a_s1, q24a_s1, q24b_s1, q25_s1, q22_s2, q25_s2, q25a_s2, q26a_s2, q26b_s2, q27_s2, q18_s3, q37a_s3, q37b_s3, q38a_s3, q38b_s3, q39_s3 FROM mailed_survey)
    UNPIVOT INCLUDE NULLS (response FOR question IN (q21_s1, q23_s1, q23a_s1, q24a_s1, q24b_s1, q25_s1, q22_s2, q25_s2, q25a_s2, q26a_s2, q26b_s2, q27_s2, q18_s3, q37a_s3, q37b_s3, q38a_s3, q38b_s3, q39_s3))
