-- Sleep architecture per recording from the current epoch scorings.
WITH cur AS (
    SELECT recording_id, epoch, stage, (CASE WHEN isnan(spo2) THEN NULL ELSE spo2 END) AS spo2, scored_at,
           count(*) OVER (PARTITION BY recording_id, epoch) AS n_scorings
    FROM sleep_epochs
    QUALIFY row_number() OVER (PARTITION BY recording_id, epoch
                               ORDER BY scored_at DESC, stage ASC NULLS LAST, (CASE WHEN isnan(spo2) THEN NULL ELSE spo2 END) ASC NULLS LAST) = 1
), c AS (
    SELECT recording_id, epoch, spo2,
           CASE WHEN upper(trim(stage)) IN ('W', 'N1', 'N2', 'N3', 'R') THEN upper(trim(stage)) END AS st
    FROM cur
), s AS (
    SELECT recording_id, count(*) AS n, count(*) FILTER (WHERE st = 'W') AS n_w,
           count(*) FILTER (WHERE st = 'N1') AS n1, count(*) FILTER (WHERE st = 'N2') AS n2,
           count(*) FILTER (WHERE st = 'N3') AS n3, count(*) FILTER (WHERE st = 'R') AS nr,
           min(epoch) AS first_epoch, min(epoch) FILTER (WHERE st IN ('N1', 'N2', 'N3', 'R')) AS first_sleep,
           min(epoch) FILTER (WHERE st = 'R') AS first_rem,
           avg(spo2) FILTER (WHERE st IN ('N1', 'N2', 'N3', 'R') AND spo2 > 0 AND spo2 <= 100) AS avg_spo2_sleep,
           min(spo2) FILTER (WHERE st IN ('N1', 'N2', 'N3', 'R') AND spo2 > 0 AND spo2 <= 100) AS min_spo2_sleep,
           count(*) FILTER (WHERE st IN ('N1', 'N2', 'N3', 'R') AND spo2 > 0 AND spo2 <= 100) AS n_spo2,
           count(*) FILTER (WHERE st IN ('N1', 'N2', 'N3', 'R') AND spo2 > 0 AND spo2 < 90) AS n_below90
    FROM c GROUP BY recording_id
), wk AS (
    SELECT c.recording_id, count(*) AS n_waso FROM c JOIN s USING (recording_id)
    WHERE c.st = 'W' AND c.epoch > s.first_sleep GROUP BY c.recording_id
), arch AS (
    SELECT s.recording_id, n * 0.5::DOUBLE AS time_in_bed_min, (n1 + n2 + n3 + nr) * 0.5::DOUBLE AS tst_min, nr * 0.5::DOUBLE AS rem_min,
           (n1 + n2 + n3) * 0.5::DOUBLE AS nrem_min,
           CASE WHEN n1 + n2 + n3 + nr > 0 THEN 100.0 * n1 / (n1 + n2 + n3 + nr) END AS pct_n1,
           CASE WHEN n1 + n2 + n3 + nr > 0 THEN 100.0 * n2 / (n1 + n2 + n3 + nr) END AS pct_n2,
           CASE WHEN n1 + n2 + n3 + nr > 0 THEN 100.0 * n3 / (n1 + n2 + n3 + nr) END AS pct_n3,
           CASE WHEN n1 + n2 + n3 + nr > 0 THEN 100.0 * nr / (n1 + n2 + n3 + nr) END AS pct_rem,
           (first_sleep - first_epoch) * 0.5::DOUBLE AS sleep_latency_min,
           (first_rem - first_sleep) * 0.5::DOUBLE AS rem_latency_min,
           coalesce(n_waso, 0) * 0.5::DOUBLE AS waso_min,
           100.0 * (n1 + n2 + n3 + nr) / n AS efficiency_pct,
           avg_spo2_sleep, min_spo2_sleep,
           CASE WHEN n_spo2 > 0 THEN 100.0 * n_below90 / n_spo2 END AS pct_sleep_below90
    FROM s LEFT JOIN wk USING (recording_id)
)
SELECT recording_id, time_in_bed_min, tst_min, rem_min, nrem_min, pct_n1, pct_n2, pct_n3, pct_rem,
       sleep_latency_min, rem_latency_min, waso_min, efficiency_pct
FROM arch
