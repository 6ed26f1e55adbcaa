-- Breathing events per hour of REM and of non-REM sleep, by the stage scored when they began.
WITH stages AS (
    SELECT recording_id, epoch, upper(trim(stage)) AS stage FROM sleep_epochs
    QUALIFY row_number() OVER (PARTITION BY recording_id, epoch ORDER BY scored_at DESC, stage ASC NULLS LAST) = 1
), events AS (
    SELECT DISTINCT ON (event_id) event_id, recording_id, onset_s FROM resp_events
    WHERE lower(trim(kind)) = 'apnea' OR (lower(trim(kind)) = 'hypopnea' AND desat_pct >= 3 AND NOT isnan(desat_pct))
), slept AS (
    SELECT *, CASE WHEN stage = 'R' THEN 'rem' WHEN stage IN ('N1', 'N2', 'N3') THEN 'nrem' END AS sleep_state FROM stages
), minutes AS (
    SELECT recording_id, sleep_state, 0.5::DOUBLE * count(*) AS m FROM slept GROUP BY ALL
), hits AS (
    SELECT s.recording_id, s.sleep_state, count(*) AS n FROM slept s
    JOIN events e ON e.recording_id = s.recording_id AND e.onset_s >= 30 * s.epoch AND e.onset_s < 30 * (s.epoch + 1)
    GROUP BY ALL
), wanted AS (
    SELECT recording_id, unnest(['rem', 'nrem']) AS sleep_state FROM (SELECT DISTINCT recording_id FROM sleep_epochs)
)
SELECT recording_id, sleep_state, coalesce(m, 0) AS sleep_min, coalesce(n, 0) AS n_events,
       CASE WHEN m > 0 THEN coalesce(n, 0) / (m / 60) END AS event_index
FROM wanted LEFT JOIN minutes USING (recording_id, sleep_state) LEFT JOIN hits USING (recording_id, sleep_state)
