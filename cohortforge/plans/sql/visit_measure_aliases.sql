-- Visit measures under their harmonized names.
SELECT row_ord, visit_no, subject_id AS harm_id,
    (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END) AS harm_bmi, (CASE WHEN isnan(sbp_mean) THEN NULL ELSE sbp_mean END) AS harm_bp_systolic,
    (CASE WHEN isnan(dbp_mean) THEN NULL ELSE dbp_mean END) AS harm_bp_diastolic, (CASE WHEN isnan(ahi) THEN NULL ELSE ahi END) AS harm_ahi_hp4u_aasm15,
    (CASE WHEN isnan(ahi3) THEN NULL ELSE ahi3 END) AS harm_ahi_hp3u, (CASE WHEN isnan(tst) THEN NULL ELSE tst END) AS harm_tst_f1,
    (CASE WHEN isnan(se) THEN NULL ELSE se END) AS harm_ttleffsp_f1, (CASE WHEN isnan(sleep_latency) THEN NULL ELSE sleep_latency END) AS harm_ttllatsp_f1,
    (CASE WHEN isnan(rem_latency) THEN NULL ELSE rem_latency END) AS harm_ttlprdsp_s1sr, (CASE WHEN isnan(waso) THEN NULL ELSE waso END) AS harm_waso_f1,
    (CASE WHEN isnan(pcttststagen1) THEN NULL ELSE pcttststagen1 END) AS harm_pctdursp_s1, (CASE WHEN isnan(pcttststagen2) THEN NULL ELSE pcttststagen2 END) AS harm_pctdursp_s2,
    (CASE WHEN isnan(pcttststage34) THEN NULL ELSE pcttststage34 END) AS harm_pctdursp_s3, (CASE WHEN isnan(pcttstrem) THEN NULL ELSE pcttstrem END) AS harm_pctdursp_sr,
    (CASE WHEN isnan(mean_desat_dur) THEN NULL ELSE mean_desat_dur END) AS harm_avgdurah_hp4u, (CASE WHEN isnan(ptstl90) THEN NULL ELSE ptstl90 END) AS harm_pctdursp_salt90,
    (CASE WHEN isnan(avgo2sattst) THEN NULL ELSE avgo2sattst END) AS harm_avglvlsa, (CASE WHEN isnan(minsao2tst) THEN NULL ELSE minsao2tst END) AS harm_minlvlsa
FROM visits
