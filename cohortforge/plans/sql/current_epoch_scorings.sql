-- Current scoring per recording epoch: latest scored_at, then smallest stage text, then smallest spo2.
WITH cur AS (
    SELECT recording_id, epoch, stage, (CASE WHEN isnan(spo2) THEN NULL ELSE spo2 END) AS spo2, scored_at,
           count(*) OVER (PARTITION BY recording_id, epoch) AS n_scorings
    FROM sleep_epochs
    QUALIFY row_number() OVER (PARTITION BY recording_id, epoch
                               ORDER BY scored_at DESC, stage ASC NULLS LAST, (CASE WHEN isnan(spo2) THEN NULL ELSE spo2 END) ASC NULLS LAST) = 1
)
SELECT recording_id, epoch,
       CASE WHEN upper(trim(stage)) IN ('W', 'N1', 'N2', 'N3', 'R') THEN upper(trim(stage)) END AS stage,
       spo2, scored_at, n_scorings
FROM cur
