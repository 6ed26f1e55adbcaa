-- Survey release rows: visit 0 after agency, season answers as months, NaN as NULL.
SELECT subject_id, agency, 0 AS visit_no,
    CASE (CASE WHEN isnan(q17b_s1) THEN NULL ELSE q17b_s1 END) WHEN 21 THEN 4.0 WHEN 22 THEN 7.0 WHEN 23 THEN 10.0 ELSE (CASE WHEN isnan(q17b_s1) THEN NULL ELSE q17b_s1 END) END AS q17b_s1,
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
    (CASE WHEN isnan(q39_s3) THEN NULL ELSE q39_s3 END) AS q39_s3,
    (CASE WHEN isnan(q14c_s3) THEN NULL ELSE q14c_s3 END) AS q14c_s3,
    (CASE WHEN isnan(q14d_s3) THEN NULL ELSE q14d_s3 END) AS q14d_s3,
    (CASE WHEN isnan(q16c_s1) THEN NULL ELSE q16c_s1 END) AS q16c_s1,
    (CASE WHEN isnan(q16c_s2) THEN NULL ELSE q16c_s2 END) AS q16c_s2,
    (CASE WHEN isnan(q16d_s1) THEN NULL ELSE q16d_s1 END) AS q16d_s1,
    (CASE WHEN isnan(q16d_s2) THEN NULL ELSE q16d_s2 END) AS q16d_s2,
    (CASE WHEN isnan(q17_s1) THEN NULL ELSE q17_s1 END) AS q17_s1,
    (CASE WHEN isnan(q17a_s1) THEN NULL ELSE q17a_s1 END) AS q17a_s1,
    (CASE WHEN isnan(q17c_s1) THEN NULL ELSE q17c_s1 END) AS q17c_s1,
    (CASE WHEN isnan(q19_s1) THEN NULL ELSE q19_s1 END) AS q19_s1,
    (CASE WHEN isnan(q19a_s2) THEN NULL ELSE q19a_s2 END) AS q19a_s2,
    (CASE WHEN isnan(q19b_s2) THEN NULL ELSE q19b_s2 END) AS q19b_s2,
    (CASE WHEN isnan(q27_s3) THEN NULL ELSE q27_s3 END) AS q27_s3,
    (CASE WHEN isnan(q30_s3) THEN NULL ELSE q30_s3 END) AS q30_s3
FROM mailed_survey
