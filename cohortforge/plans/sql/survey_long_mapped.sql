-- Long survey rows with wave label and harmonized measure of each question.
SELECT subject_id, question, 'S' || nullif(regexp_extract(question, '_s([0-9]+)', 1), '') AS harm_visit,
    CASE WHEN question IN ('q21_s1', 'q22_s2', 'q18_s3') THEN 'harm_current_smoker'
         WHEN question IN ('q23_s1', 'q25_s2', 'q37a_s3') THEN 'harm_age'
         WHEN question IN ('q23a_s1', 'q25a_s2', 'q37b_s3') THEN 'harm_sex'
         WHEN question IN ('q24a_s1', 'q26a_s2', 'q38a_s3') THEN 'height_feet'
         WHEN question IN ('q24b_s1', 'q26b_s2', 'q38b_s3') THEN 'height_inches'
         WHEN question IN ('q25_s1', 'q27_s2', 'q39_s3') THEN 'weight_lbs' END AS measure,
    (CASE WHEN isnan(response) THEN NULL ELSE response END) AS response
FROM (SELECT subject_id, q21_s1, q23_s1, q23a_s1, q24a_s1, q24b_s1, q25_s1, q22_s2, q25_s2, q25a_s2, q26a_s2, q26b_s2, q27_s2, q18_s3, q37a_s3, q37b_s3, q38a_s3, q38b_s3, q39_s3 FROM mailed_survey)
    UNPIVOT INCLUDE NULLS (response FOR question IN (q21_s1, q23_s1, q23a_s1, q24a_s1, q24b_s1, q25_s1, q22_s2, q25_s2, q25a_s2, q26a_s2, q26b_s2, q27_s2, q18_s3, q37a_s3, q37b_s3, q38a_s3, q38b_s3, q39_s3))
