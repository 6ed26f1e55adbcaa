-- Unbroken runs of sleep epochs and awakenings per recording.
WITH cur AS (
    SELECT recording_id, epoch, CASE WHEN upper(trim(stage)) IN ('W', 'N1', 'N2', 'N3', 'R') THEN upper(trim(stage)) END AS stage
    FROM sleep_epochs
    QUALIFY row_number() OVER (PARTITION BY recording_id, epoch ORDER BY scored_at DESC, stage ASC NULLS LAST) = 1
), runs AS (
    SELECT recording_id, count(*) AS epochs FROM (
        SELECT recording_id, epoch - row_number() OVER (PARTITION BY recording_id ORDER BY epoch) AS run
        FROM cur WHERE stage <> 'W')
    GROUP BY recording_id, run
), lengths AS (
    SELECT recording_id, count(*) AS n_bouts, max(epochs) / 2 AS longest, sum(epochs) / 2 AS minutes FROM runs GROUP BY recording_id
), woken AS (
    SELECT a.recording_id, count(b.epoch) AS awakenings
    FROM cur a LEFT JOIN cur b ON a.recording_id = b.recording_id AND b.epoch = a.epoch + 1 AND b.stage = 'W' AND a.stage <> 'W'
    GROUP BY a.recording_id
)
SELECT recording_id, coalesce(n_bouts, 0) AS n_bouts, longest AS longest_bout_min, minutes / n_bouts AS mean_bout_min, awakenings,
       awakenings / (minutes / 60) AS awakenings_per_hour
FROM woken LEFT JOIN lengths USING (recording_id)
