-- Every distinct diary clock value with its seconds since midnight.
WITH d AS (SELECT bedtime1 AS value FROM mslt UNION SELECT bedtime2 AS value FROM mslt UNION SELECT bedtime3 AS value FROM mslt UNION SELECT bedtime4 AS value FROM mslt UNION SELECT bedtime5 AS value FROM mslt UNION SELECT bedtime6 AS value FROM mslt UNION SELECT waketime1 AS value FROM mslt UNION SELECT waketime2 AS value FROM mslt UNION SELECT waketime3 AS value FROM mslt UNION SELECT waketime4 AS value FROM mslt UNION SELECT waketime5 AS value FROM mslt UNION SELECT waketime6 AS value FROM mslt UNION SELECT waketime7 AS value FROM mslt)
SELECT value, CAST(CASE WHEN (CASE WHEN length(nullif(value, '')) < 4 THEN lpad(value, 4, '0') ELSE nullif(value, '') END) = '2400' THEN 86400 WHEN regexp_full_match(CASE WHEN length(nullif(value, '')) < 4 THEN lpad(value, 4, '0') ELSE nullif(value, '') END, '[0-9]{4}') AND CAST(substr(CASE WHEN length(nullif(value, '')) < 4 THEN lpad(value, 4, '0') ELSE nullif(value, '') END, 1, 2) AS INTEGER) <= 23 AND CAST(substr(CASE WHEN length(nullif(value, '')) < 4 THEN lpad(value, 4, '0') ELSE nullif(value, '') END, 3, 2) AS INTEGER) <= 59 THEN CAST(substr(CASE WHEN length(nullif(value, '')) < 4 THEN lpad(value, 4, '0') ELSE nullif(value, '') END, 1, 2) AS INTEGER) * 3600 + CAST(substr(CASE WHEN length(nullif(value, '')) < 4 THEN lpad(value, 4, '0') ELSE nullif(value, '') END, 3, 2) AS INTEGER) * 60 END AS INTEGER) AS seconds FROM d
