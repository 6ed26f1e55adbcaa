-- Nap test release: first row per visit key, diary clock times as seconds since midnight,
-- sex and race of the matching deduplicated visit.
WITH m AS (
    SELECT * FROM mslt QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
), v AS (
    SELECT subject_id, visit_no, nullif(sex, '') AS sex, race FROM visits
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
)
SELECT m.subject_id, m.visit_no, m.row_ord,
    CAST(CASE WHEN (CASE WHEN length(nullif(bedtime1, '')) < 4 THEN lpad(bedtime1, 4, '0') ELSE nullif(bedtime1, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(bedtime1, '')) < 4 THEN lpad(bedtime1, 4, '0') ELSE nullif(bedtime1, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(bedtime1, '')) < 4 THEN lpad(bedtime1, 4, '0') ELSE nullif(bedtime1, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(bedtime1, '')) < 4 THEN lpad(bedtime1, 4, '0') ELSE nullif(bedtime1, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(bedtime1, '')) < 4 THEN lpad(bedtime1, 4, '0') ELSE nullif(bedtime1, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(bedtime1, '')) < 4 THEN lpad(bedtime1, 4, '0') ELSE nullif(bedtime1, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS bedtime1,
    CAST(CASE WHEN (CASE WHEN length(nullif(bedtime2, '')) < 4 THEN lpad(bedtime2, 4, '0') ELSE nullif(bedtime2, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(bedtime2, '')) < 4 THEN lpad(bedtime2, 4, '0') ELSE nullif(bedtime2, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(bedtime2, '')) < 4 THEN lpad(bedtime2, 4, '0') ELSE nullif(bedtime2, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(bedtime2, '')) < 4 THEN lpad(bedtime2, 4, '0') ELSE nullif(bedtime2, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(bedtime2, '')) < 4 THEN lpad(bedtime2, 4, '0') ELSE nullif(bedtime2, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(bedtime2, '')) < 4 THEN lpad(bedtime2, 4, '0') ELSE nullif(bedtime2, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS bedtime2,
    CAST(CASE WHEN (CASE WHEN length(nullif(bedtime3, '')) < 4 THEN lpad(bedtime3, 4, '0') ELSE nullif(bedtime3, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(bedtime3, '')) < 4 THEN lpad(bedtime3, 4, '0') ELSE nullif(bedtime3, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(bedtime3, '')) < 4 THEN lpad(bedtime3, 4, '0') ELSE nullif(bedtime3, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(bedtime3, '')) < 4 THEN lpad(bedtime3, 4, '0') ELSE nullif(bedtime3, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(bedtime3, '')) < 4 THEN lpad(bedtime3, 4, '0') ELSE nullif(bedtime3, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(bedtime3, '')) < 4 THEN lpad(bedtime3, 4, '0') ELSE nullif(bedtime3, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS bedtime3,
    CAST(CASE WHEN (CASE WHEN length(nullif(bedtime4, '')) < 4 THEN lpad(bedtime4, 4, '0') ELSE nullif(bedtime4, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(bedtime4, '')) < 4 THEN lpad(bedtime4, 4, '0') ELSE nullif(bedtime4, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(bedtime4, '')) < 4 THEN lpad(bedtime4, 4, '0') ELSE nullif(bedtime4, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(bedtime4, '')) < 4 THEN lpad(bedtime4, 4, '0') ELSE nullif(bedtime4, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(bedtime4, '')) < 4 THEN lpad(bedtime4, 4, '0') ELSE nullif(bedtime4, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(bedtime4, '')) < 4 THEN lpad(bedtime4, 4, '0') ELSE nullif(bedtime4, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS bedtime4,
    CAST(CASE WHEN (CASE WHEN length(nullif(bedtime5, '')) < 4 THEN lpad(bedtime5, 4, '0') ELSE nullif(bedtime5, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(bedtime5, '')) < 4 THEN lpad(bedtime5, 4, '0') ELSE nullif(bedtime5, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(bedtime5, '')) < 4 THEN lpad(bedtime5, 4, '0') ELSE nullif(bedtime5, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(bedtime5, '')) < 4 THEN lpad(bedtime5, 4, '0') ELSE nullif(bedtime5, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(bedtime5, '')) < 4 THEN lpad(bedtime5, 4, '0') ELSE nullif(bedtime5, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(bedtime5, '')) < 4 THEN lpad(bedtime5, 4, '0') ELSE nullif(bedtime5, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS bedtime5,
    CAST(CASE WHEN (CASE WHEN length(nullif(bedtime6, '')) < 4 THEN lpad(bedtime6, 4, '0') ELSE nullif(bedtime6, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(bedtime6, '')) < 4 THEN lpad(bedtime6, 4, '0') ELSE nullif(bedtime6, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(bedtime6, '')) < 4 THEN lpad(bedtime6, 4, '0') ELSE nullif(bedtime6, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(bedtime6, '')) < 4 THEN lpad(bedtime6, 4, '0') ELSE nullif(bedtime6, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(bedtime6, '')) < 4 THEN lpad(bedtime6, 4, '0') ELSE nullif(bedtime6, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(bedtime6, '')) < 4 THEN lpad(bedtime6, 4, '0') ELSE nullif(bedtime6, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS bedtime6,
    CAST(CASE WHEN (CASE WHEN length(nullif(waketime1, '')) < 4 THEN lpad(waketime1, 4, '0') ELSE nullif(waketime1, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(waketime1, '')) < 4 THEN lpad(waketime1, 4, '0') ELSE nullif(waketime1, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(waketime1, '')) < 4 THEN lpad(waketime1, 4, '0') ELSE nullif(waketime1, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(waketime1, '')) < 4 THEN lpad(waketime1, 4, '0') ELSE nullif(waketime1, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(waketime1, '')) < 4 THEN lpad(waketime1, 4, '0') ELSE nullif(waketime1, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(waketime1, '')) < 4 THEN lpad(waketime1, 4, '0') ELSE nullif(waketime1, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS waketime1,
    CAST(CASE WHEN (CASE WHEN length(nullif(waketime2, '')) < 4 THEN lpad(waketime2, 4, '0') ELSE nullif(waketime2, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(waketime2, '')) < 4 THEN lpad(waketime2, 4, '0') ELSE nullif(waketime2, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(waketime2, '')) < 4 THEN lpad(waketime2, 4, '0') ELSE nullif(waketime2, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(waketime2, '')) < 4 THEN lpad(waketime2, 4, '0') ELSE nullif(waketime2, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(waketime2, '')) < 4 THEN lpad(waketime2, 4, '0') ELSE nullif(waketime2, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(waketime2, '')) < 4 THEN lpad(waketime2, 4, '0') ELSE nullif(waketime2, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS waketime2,
    CAST(CASE WHEN (CASE WHEN length(nullif(waketime3, '')) < 4 THEN lpad(waketime3, 4, '0') ELSE nullif(waketime3, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(waketime3, '')) < 4 THEN lpad(waketime3, 4, '0') ELSE nullif(waketime3, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(waketime3, '')) < 4 THEN lpad(waketime3, 4, '0') ELSE nullif(waketime3, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(waketime3, '')) < 4 THEN lpad(waketime3, 4, '0') ELSE nullif(waketime3, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(waketime3, '')) < 4 THEN lpad(waketime3, 4, '0') ELSE nullif(waketime3, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(waketime3, '')) < 4 THEN lpad(waketime3, 4, '0') ELSE nullif(waketime3, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS waketime3,
    CAST(CASE WHEN (CASE WHEN length(nullif(waketime4, '')) < 4 THEN lpad(waketime4, 4, '0') ELSE nullif(waketime4, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(waketime4, '')) < 4 THEN lpad(waketime4, 4, '0') ELSE nullif(waketime4, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(waketime4, '')) < 4 THEN lpad(waketime4, 4, '0') ELSE nullif(waketime4, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(waketime4, '')) < 4 THEN lpad(waketime4, 4, '0') ELSE nullif(waketime4, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(waketime4, '')) < 4 THEN lpad(waketime4, 4, '0') ELSE nullif(waketime4, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(waketime4, '')) < 4 THEN lpad(waketime4, 4, '0') ELSE nullif(waketime4, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS waketime4,
    CAST(CASE WHEN (CASE WHEN length(nullif(waketime5, '')) < 4 THEN lpad(waketime5, 4, '0') ELSE nullif(waketime5, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(waketime5, '')) < 4 THEN lpad(waketime5, 4, '0') ELSE nullif(waketime5, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(waketime5, '')) < 4 THEN lpad(waketime5, 4, '0') ELSE nullif(waketime5, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(waketime5, '')) < 4 THEN lpad(waketime5, 4, '0') ELSE nullif(waketime5, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(waketime5, '')) < 4 THEN lpad(waketime5, 4, '0') ELSE nullif(waketime5, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(waketime5, '')) < 4 THEN lpad(waketime5, 4, '0') ELSE nullif(waketime5, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS waketime5,
    CAST(CASE WHEN (CASE WHEN length(nullif(waketime6, '')) < 4 THEN lpad(waketime6, 4, '0') ELSE nullif(waketime6, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(waketime6, '')) < 4 THEN lpad(waketime6, 4, '0') ELSE nullif(waketime6, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(waketime6, '')) < 4 THEN lpad(waketime6, 4, '0') ELSE nullif(waketime6, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(waketime6, '')) < 4 THEN lpad(waketime6, 4, '0') ELSE nullif(waketime6, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(waketime6, '')) < 4 THEN lpad(waketime6, 4, '0') ELSE nullif(waketime6, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(waketime6, '')) < 4 THEN lpad(waketime6, 4, '0') ELSE nullif(waketime6, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS waketime6,
    CAST(CASE WHEN (CASE WHEN length(nullif(waketime7, '')) < 4 THEN lpad(waketime7, 4, '0') ELSE nullif(waketime7, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(waketime7, '')) < 4 THEN lpad(waketime7, 4, '0') ELSE nullif(waketime7, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(waketime7, '')) < 4 THEN lpad(waketime7, 4, '0') ELSE nullif(waketime7, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(waketime7, '')) < 4 THEN lpad(waketime7, 4, '0') ELSE nullif(waketime7, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(waketime7, '')) < 4 THEN lpad(waketime7, 4, '0') ELSE nullif(waketime7, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(waketime7, '')) < 4 THEN lpad(waketime7, 4, '0') ELSE nullif(waketime7, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS waketime7,
    (CASE WHEN isnan(naptime1) THEN NULL ELSE naptime1 END) AS naptime1,
    (CASE WHEN isnan(naptime2) THEN NULL ELSE naptime2 END) AS naptime2,
    (CASE WHEN isnan(naptime3) THEN NULL ELSE naptime3 END) AS naptime3,
    (CASE WHEN isnan(naptime4) THEN NULL ELSE naptime4 END) AS naptime4,
    (CASE WHEN isnan(naptime5) THEN NULL ELSE naptime5 END) AS naptime5,
    (CASE WHEN isnan(naptime6) THEN NULL ELSE naptime6 END) AS naptime6,
    (CASE WHEN isnan(naptime7) THEN NULL ELSE naptime7 END) AS naptime7,
    (CASE WHEN isnan(mslt_lat1) THEN NULL ELSE mslt_lat1 END) AS mslt_lat1,
    (CASE WHEN isnan(mslt_lat2) THEN NULL ELSE mslt_lat2 END) AS mslt_lat2,
    (CASE WHEN isnan(mslt_lat3) THEN NULL ELSE mslt_lat3 END) AS mslt_lat3,
    (CASE WHEN isnan(mslt_lat4) THEN NULL ELSE mslt_lat4 END) AS mslt_lat4,
    (CASE WHEN isnan(mslt_lat5) THEN NULL ELSE mslt_lat5 END) AS mslt_lat5,
    v.sex, v.race
FROM m LEFT JOIN v ON m.subject_id IS NOT DISTINCT FROM v.subject_id AND m.visit_no IS NOT DISTINCT FROM v.visit_no
