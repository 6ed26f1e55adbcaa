-- Harmonized 28-column rows of the deduplicated visits (first row per key in file order).
WITH kept AS (
    SELECT * FROM visits
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
), v AS (
    SELECT subject_id, visit_no, (CASE WHEN isnan(age) THEN NULL ELSE age END) AS age, nullif(sex, '') AS sex, race,
           nullif(smoke, '') AS smoke, nullif(smoke_curr, '') AS smoke_curr,
           (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END) AS bmi, (CASE WHEN isnan(sbp_mean) THEN NULL ELSE sbp_mean END) AS sbp_mean,
           (CASE WHEN isnan(dbp_mean) THEN NULL ELSE dbp_mean END) AS dbp_mean, (CASE WHEN isnan(ahi) THEN NULL ELSE ahi END) AS ahi,
           (CASE WHEN isnan(ahi3) THEN NULL ELSE ahi3 END) AS ahi3, (CASE WHEN isnan(tst) THEN NULL ELSE tst END) AS tst,
           (CASE WHEN isnan(se) THEN NULL ELSE se END) AS se, (CASE WHEN isnan(sleep_latency) THEN NULL ELSE sleep_latency END) AS sleep_latency,
           (CASE WHEN isnan(rem_latency) THEN NULL ELSE rem_latency END) AS rem_latency, (CASE WHEN isnan(waso) THEN NULL ELSE waso END) AS waso,
           (CASE WHEN isnan(pcttststagen1) THEN NULL ELSE pcttststagen1 END) AS pcttststagen1,
           (CASE WHEN isnan(pcttststagen2) THEN NULL ELSE pcttststagen2 END) AS pcttststagen2,
           (CASE WHEN isnan(pcttststage34) THEN NULL ELSE pcttststage34 END) AS pcttststage34,
           (CASE WHEN isnan(pcttstrem) THEN NULL ELSE pcttstrem END) AS pcttstrem,
           (CASE WHEN isnan(mean_desat_dur) THEN NULL ELSE mean_desat_dur END) AS mean_desat_dur,
           (CASE WHEN isnan(ptstl90) THEN NULL ELSE ptstl90 END) AS ptstl90, (CASE WHEN isnan(avgo2sattst) THEN NULL ELSE avgo2sattst END) AS avgo2sattst,
           (CASE WHEN isnan(minsao2tst) THEN NULL ELSE minsao2tst END) AS minsao2tst
    FROM kept
)
SELECT
    CAST(subject_id AS BIGINT) AS harm_id,
    CAST(visit_no AS VARCHAR) AS harm_visit,
    CAST(visit_no AS INTEGER) AS visit_no,
    CASE WHEN age > 89 THEN 90.0 ELSE age END AS harm_age,
    CASE WHEN age > 89 THEN 'yes' WHEN age <= 89 THEN 'no' END AS harm_age_gt89,
    CASE sex WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' WHEN '.' THEN 'not reported' END AS harm_sex,
    CASE race WHEN 0 THEN 'asian' WHEN 1 THEN 'black or african american' WHEN 2 THEN 'hispanic'
              WHEN 3 THEN 'american indian or alaska native' WHEN 5 THEN 'white' END AS harm_race,
    bmi AS harm_bmi, sbp_mean AS harm_bp_systolic, dbp_mean AS harm_bp_diastolic,
    CASE WHEN smoke_curr = 'N' OR smoke = 'N' THEN 'no' WHEN smoke_curr = 'Y' THEN 'yes' END AS harm_current_smoker,
    CASE smoke WHEN 'N' THEN 'no' WHEN 'Y' THEN 'yes' END AS harm_ever_smoker,
    ahi AS harm_ahi_hp4u_aasm15, ahi3 AS harm_ahi_hp3u, tst AS harm_tst_f1, se AS harm_ttleffsp_f1,
    sleep_latency AS harm_ttllatsp_f1, rem_latency AS harm_ttlprdsp_s1sr, waso AS harm_waso_f1,
    pcttststagen1 AS harm_pctdursp_s1, pcttststagen2 AS harm_pctdursp_s2, pcttststage34 AS harm_pctdursp_s3,
    pcttstrem AS harm_pctdursp_sr, mean_desat_dur AS harm_avgdurah_hp4u, ptstl90 AS harm_pctdursp_salt90,
    avgo2sattst AS harm_avglvlsa, minsao2tst AS harm_minlvlsa,
    'cohort-visit' || CAST(visit_no AS VARCHAR) || '-' || CAST(subject_id AS VARCHAR) AS harm_file_prefix
FROM v
