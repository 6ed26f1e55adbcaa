-- Seconds of each sleep stage within at least one counted breathing event.
WITH cur AS (
    SELECT recording_id, epoch, CASE WHEN upper(trim(stage)) IN ('W', 'N1', 'N2', 'N3', 'R') THEN upper(trim(stage)) END AS stage
    FROM sleep_epochs
    QUALIFY row_number() OVER (PARTITION BY recording_id, epoch ORDER BY scored_at DESC, stage ASC NULLS LAST) = 1
), events AS (
    SELECT DISTINCT event_id, recording_id, onset_s, onset_s + duration_s AS end_s FROM resp_events
    WHERE isfinite(onset_s) AND isfinite(duration_s) AND duration_s > 0
      AND (lower(trim(kind)) = 'apnea' OR lower(trim(kind)) = 'hypopnea' AND desat_pct >= 3 AND NOT isnan(desat_pct))
), pieces AS (
    SELECT recording_id, epoch, stage, greatest(onset_s, 30.0 * epoch) AS s, least(end_s, 30.0 * epoch + 30) AS e
    FROM cur JOIN events USING (recording_id) WHERE onset_s < 30.0 * epoch + 30 AND end_s > 30.0 * epoch
), once AS (
    SELECT recording_id, stage, greatest(0, e - greatest(s, coalesce(max(e) OVER (
        PARTITION BY recording_id, epoch ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s))) AS seconds
    FROM pieces
), stages AS (
    SELECT recording_id, stage, 30.0::DOUBLE * count(*) AS stage_s FROM cur WHERE stage IS NOT NULL GROUP BY ALL
), within AS (
    SELECT recording_id, stage, round(sum(seconds)::DOUBLE, 3) AS event_s FROM once GROUP BY ALL
)
SELECT recording_id, stage, stage_s, coalesce(event_s, 0) AS event_s, 100 * coalesce(event_s, 0) / stage_s AS event_pct
FROM stages LEFT JOIN within USING (recording_id, stage)
