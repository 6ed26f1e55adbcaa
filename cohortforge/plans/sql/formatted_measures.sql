-- Visit measures rounded half away from zero: 2 decimals, 9 for BMI (rounded as decimals).
SELECT row_ord,
    CAST(round(CAST((CASE WHEN isnan(age) THEN NULL ELSE age END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS age,
    CAST(round(CAST((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END) AS DECIMAL(38, 17)), 9) AS DOUBLE) AS bmi,
    CAST(round(CAST((CASE WHEN isnan(sbp_mean) THEN NULL ELSE sbp_mean END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS sbp_mean,
    CAST(round(CAST((CASE WHEN isnan(dbp_mean) THEN NULL ELSE dbp_mean END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS dbp_mean,
    CAST(round(CAST((CASE WHEN isnan(ahi) THEN NULL ELSE ahi END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ahi,
    CAST(round(CAST((CASE WHEN isnan(ahi3) THEN NULL ELSE ahi3 END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ahi3,
    CAST(round(CAST((CASE WHEN isnan(tst) THEN NULL ELSE tst END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS tst,
    CAST(round(CAST((CASE WHEN isnan(se) THEN NULL ELSE se END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS se,
    CAST(round(CAST((CASE WHEN isnan(sleep_latency) THEN NULL ELSE sleep_latency END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS sleep_latency,
    CAST(round(CAST((CASE WHEN isnan(rem_latency) THEN NULL ELSE rem_latency END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS rem_latency,
    CAST(round(CAST((CASE WHEN isnan(waso) THEN NULL ELSE waso END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS waso,
    CAST(round(CAST((CASE WHEN isnan(pcttststagen1) THEN NULL ELSE pcttststagen1 END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pcttststagen1,
    CAST(round(CAST((CASE WHEN isnan(pcttststagen2) THEN NULL ELSE pcttststagen2 END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pcttststagen2,
    CAST(round(CAST((CASE WHEN isnan(pcttststage34) THEN NULL ELSE pcttststage34 END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pcttststage34,
    CAST(round(CAST((CASE WHEN isnan(pcttstrem) THEN NULL ELSE pcttstrem END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS pcttstrem,
    CAST(round(CAST((CASE WHEN isnan(mean_desat_dur) THEN NULL ELSE mean_desat_dur END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS mean_desat_dur,
    CAST(round(CAST((CASE WHEN isnan(ptstl90) THEN NULL ELSE ptstl90 END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS ptstl90,
    CAST(round(CAST((CASE WHEN isnan(avgo2sattst) THEN NULL ELSE avgo2sattst END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avgo2sattst,
    CAST(round(CAST((CASE WHEN isnan(minsao2tst) THEN NULL ELSE minsao2tst END) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS minsao2tst
FROM visits
