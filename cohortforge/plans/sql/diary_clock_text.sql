-- Diary clock columns as HH:MM text, zero-padded to 4 characters, other columns unchanged.
SELECT subject_id, visit_no, row_ord,
    substr(CASE WHEN length(nullif(bedtime1, '')) < 4 THEN lpad(bedtime1, 4, '0') ELSE nullif(bedtime1, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(bedtime1, '')) < 4 THEN lpad(bedtime1, 4, '0') ELSE nullif(bedtime1, '') END, 3) AS bedtime1,
    substr(CASE WHEN length(nullif(bedtime2, '')) < 4 THEN lpad(bedtime2, 4, '0') ELSE nullif(bedtime2, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(bedtime2, '')) < 4 THEN lpad(bedtime2, 4, '0') ELSE nullif(bedtime2, '') END, 3) AS bedtime2,
    substr(CASE WHEN length(nullif(bedtime3, '')) < 4 THEN lpad(bedtime3, 4, '0') ELSE nullif(bedtime3, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(bedtime3, '')) < 4 THEN lpad(bedtime3, 4, '0') ELSE nullif(bedtime3, '') END, 3) AS bedtime3,
    substr(CASE WHEN length(nullif(bedtime4, '')) < 4 THEN lpad(bedtime4, 4, '0') ELSE nullif(bedtime4, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(bedtime4, '')) < 4 THEN lpad(bedtime4, 4, '0') ELSE nullif(bedtime4, '') END, 3) AS bedtime4,
    substr(CASE WHEN length(nullif(bedtime5, '')) < 4 THEN lpad(bedtime5, 4, '0') ELSE nullif(bedtime5, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(bedtime5, '')) < 4 THEN lpad(bedtime5, 4, '0') ELSE nullif(bedtime5, '') END, 3) AS bedtime5,
    substr(CASE WHEN length(nullif(bedtime6, '')) < 4 THEN lpad(bedtime6, 4, '0') ELSE nullif(bedtime6, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(bedtime6, '')) < 4 THEN lpad(bedtime6, 4, '0') ELSE nullif(bedtime6, '') END, 3) AS bedtime6,
    substr(CASE WHEN length(nullif(waketime1, '')) < 4 THEN lpad(waketime1, 4, '0') ELSE nullif(waketime1, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(waketime1, '')) < 4 THEN lpad(waketime1, 4, '0') ELSE nullif(waketime1, '') END, 3) AS waketime1,
    substr(CASE WHEN length(nullif(waketime2, '')) < 4 THEN lpad(waketime2, 4, '0') ELSE nullif(waketime2, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(waketime2, '')) < 4 THEN lpad(waketime2, 4, '0') ELSE nullif(waketime2, '') END, 3) AS waketime2,
    substr(CASE WHEN length(nullif(waketime3, '')) < 4 THEN lpad(waketime3, 4, '0') ELSE nullif(waketime3, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(waketime3, '')) < 4 THEN lpad(waketime3, 4, '0') ELSE nullif(waketime3, '') END, 3) AS waketime3,
    substr(CASE WHEN length(nullif(waketime4, '')) < 4 THEN lpad(waketime4, 4, '0') ELSE nullif(waketime4, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(waketime4, '')) < 4 THEN lpad(waketime4, 4, '0') ELSE nullif(waketime4, '') END, 3) AS waketime4,
    substr(CASE WHEN length(nullif(waketime5, '')) < 4 THEN lpad(waketime5, 4, '0') ELSE nullif(waketime5, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(waketime5, '')) < 4 THEN lpad(waketime5, 4, '0') ELSE nullif(waketime5, '') END, 3) AS waketime5,
    substr(CASE WHEN length(nullif(waketime6, '')) < 4 THEN lpad(waketime6, 4, '0') ELSE nullif(waketime6, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(waketime6, '')) < 4 THEN lpad(waketime6, 4, '0') ELSE nullif(waketime6, '') END, 3) AS waketime6,
    substr(CASE WHEN length(nullif(waketime7, '')) < 4 THEN lpad(waketime7, 4, '0') ELSE nullif(waketime7, '') END, 1, 2) || ':' || substr(CASE WHEN length(nullif(waketime7, '')) < 4 THEN lpad(waketime7, 4, '0') ELSE nullif(waketime7, '') END, 3) AS waketime7,
    naptime1, naptime2, naptime3, naptime4, naptime5, naptime6, naptime7, mslt_lat1, mslt_lat2, mslt_lat3, mslt_lat4, mslt_lat5
FROM mslt
