-- The eighteen wave questions in release order with the key renamed.
SELECT subject_id AS harm_id,
    (CASE WHEN isnan(q21_s1) THEN NULL ELSE q21_s1 END) AS q21_s1,
    (CASE WHEN isnan(q23_s1) THEN NULL ELSE q23_s1 END) AS q23_s1,
    (CASE WHEN isnan(q23a_s1) THEN NULL ELSE q23a_s1 END) AS q23a_s1,
    (CASE WHEN isnan(q24a_s1) THEN NULL ELSE q24a_s1 END) AS q24a_s1,
    (CASE WHEN isnan(q24b_s1) THEN NULL ELSE q24b_s1 END) AS q24b_s1,
    (CASE WHEN isnan(q25_s1) THEN NULL ELSE q25_s1 END) AS q25_s1,
    (CASE WHEN isnan(q22_s2) THEN NULL ELSE q22_s2 END) AS q22_s2,
    (CASE WHEN isnan(q25_s2) THEN NULL ELSE q25_s2 END) AS q25_s2,
    (CASE WHEN isnan(q25a_s2) THEN NULL ELSE q25a_s2 END) AS q25a_s2,
    (CASE WHEN isnan(q26a_s2) THEN NULL ELSE q26a_s2 END) AS q26a_s2,
    (CASE WHEN isnan(q26b_s2) THEN NULL ELSE q26b_s2 END) AS q26b_s2,
    (CASE WHEN isnan(q27_s2) THEN NULL ELSE q27_s2 END) AS q27_s2,
    (CASE WHEN isnan(q18_s3) THEN NULL ELSE q18_s3 END) AS q18_s3,
    (CASE WHEN isnan(q37a_s3) THEN NULL ELSE q37a_s3 END) AS q37a_s3,
    (CASE WHEN isnan(q37b_s3) THEN NULL ELSE q37b_s3 END) AS q37b_s3,
    (CASE WHEN isnan(q38a_s3) THEN NULL ELSE q38a_s3 END) AS q38a_s3,
    (CASE WHEN isnan(q38b_s3) THEN NULL ELSE q38b_s3 END) AS q38b_s3,
    (CASE WHEN isnan(q39_s3) THEN NULL ELSE q39_s3 END) AS q39_s3
FROM mailed_survey
