-- Harmonized rows of answered survey waves: one per participant and wave with any of six measures.
WITH s AS (
    SELECT subject_id,
        max(CASE WHEN isnan(q21_s1) THEN NULL ELSE q21_s1 END) AS q21_s1, max(CASE WHEN isnan(q23_s1) THEN NULL ELSE q23_s1 END) AS q23_s1,
        max(CASE WHEN isnan(q23a_s1) THEN NULL ELSE q23a_s1 END) AS q23a_s1, max(CASE WHEN isnan(q24a_s1) THEN NULL ELSE q24a_s1 END) AS q24a_s1,
        max(CASE WHEN isnan(q24b_s1) THEN NULL ELSE q24b_s1 END) AS q24b_s1, max(CASE WHEN isnan(q25_s1) THEN NULL ELSE q25_s1 END) AS q25_s1,
        max(CASE WHEN isnan(q22_s2) THEN NULL ELSE q22_s2 END) AS q22_s2, max(CASE WHEN isnan(q25_s2) THEN NULL ELSE q25_s2 END) AS q25_s2,
        max(CASE WHEN isnan(q25a_s2) THEN NULL ELSE q25a_s2 END) AS q25a_s2, max(CASE WHEN isnan(q26a_s2) THEN NULL ELSE q26a_s2 END) AS q26a_s2,
        max(CASE WHEN isnan(q26b_s2) THEN NULL ELSE q26b_s2 END) AS q26b_s2, max(CASE WHEN isnan(q27_s2) THEN NULL ELSE q27_s2 END) AS q27_s2,
        max(CASE WHEN isnan(q18_s3) THEN NULL ELSE q18_s3 END) AS q18_s3, max(CASE WHEN isnan(q37a_s3) THEN NULL ELSE q37a_s3 END) AS q37a_s3,
        max(CASE WHEN isnan(q37b_s3) THEN NULL ELSE q37b_s3 END) AS q37b_s3, max(CASE WHEN isnan(q38a_s3) THEN NULL ELSE q38a_s3 END) AS q38a_s3,
        max(CASE WHEN isnan(q38b_s3) THEN NULL ELSE q38b_s3 END) AS q38b_s3, max(CASE WHEN isnan(q39_s3) THEN NULL ELSE q39_s3 END) AS q39_s3
    FROM mailed_survey GROUP BY subject_id
), w AS (
    SELECT subject_id, 'S1' AS harm_visit, q21_s1 AS smk, q23_s1 AS age, q23a_s1 AS sex, q24a_s1 AS ft, q24b_s1 AS inch, q25_s1 AS lbs FROM s
    UNION ALL
    SELECT subject_id, 'S2', q22_s2, q25_s2, q25a_s2, q26a_s2, q26b_s2, q27_s2 FROM s
    UNION ALL
    SELECT subject_id, 'S3', q18_s3, q37a_s3, q37b_s3, q38a_s3, q38b_s3, q39_s3 FROM s
)
SELECT
    CAST(subject_id AS BIGINT) AS harm_id, harm_visit, 0 AS visit_no, age AS harm_age,
    CASE WHEN age > 89 THEN 'yes' WHEN age <= 89 THEN 'no' ELSE 'not reported' END AS harm_age_gt89,
    CASE WHEN sex IS NULL THEN 'not reported' WHEN sex = 1 THEN 'male' WHEN sex = 2 THEN 'female' END AS harm_sex,
    'not reported' AS harm_race,
    CASE WHEN (12 * ft + inch) <> 0 THEN 703 * lbs / ((12 * ft + inch) * (12 * ft + inch)) END AS harm_bmi,
    CAST(NULL AS DOUBLE) AS harm_bp_systolic, CAST(NULL AS DOUBLE) AS harm_bp_diastolic,
    CASE WHEN smk IS NULL THEN 'not reported' WHEN smk = 1 THEN 'yes' WHEN smk = 2 THEN 'no' END AS harm_current_smoker,
    CAST(NULL AS VARCHAR) AS harm_ever_smoker,
    CAST(NULL AS DOUBLE) AS harm_ahi_hp4u_aasm15, CAST(NULL AS DOUBLE) AS harm_ahi_hp3u,
    CAST(NULL AS DOUBLE) AS harm_tst_f1, CAST(NULL AS DOUBLE) AS harm_ttleffsp_f1,
    CAST(NULL AS DOUBLE) AS harm_ttllatsp_f1, CAST(NULL AS DOUBLE) AS harm_ttlprdsp_s1sr,
    CAST(NULL AS DOUBLE) AS harm_waso_f1, CAST(NULL AS DOUBLE) AS harm_pctdursp_s1,
    CAST(NULL AS DOUBLE) AS harm_pctdursp_s2, CAST(NULL AS DOUBLE) AS harm_pctdursp_s3,
    CAST(NULL AS DOUBLE) AS harm_pctdursp_sr, CAST(NULL AS DOUBLE) AS harm_avgdurah_hp4u,
    CAST(NULL AS DOUBLE) AS harm_pctdursp_salt90, CAST(NULL AS DOUBLE) AS harm_avglvlsa,
    CAST(NULL AS DOUBLE) AS harm_minlvlsa, CAST(NULL AS VARCHAR) AS harm_file_prefix
FROM w
WHERE NOT (smk IS NULL AND age IS NULL AND sex IS NULL AND ft IS NULL AND inch IS NULL AND lbs IS NULL)
