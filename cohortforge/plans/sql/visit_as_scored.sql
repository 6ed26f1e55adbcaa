-- Each recording with its visit as loaded by the last scoring, and whether the newest load differs.
WITH scored AS (
    SELECT recording_id, max(scored_at) AS last_scored_at FROM sleep_epochs GROUP BY recording_id
), asked AS (
    SELECT r.recording_id, r.subject_id, r.visit_no, last_scored_at FROM recordings r LEFT JOIN scored USING (recording_id)
), rows AS (
    SELECT DISTINCT asked.recording_id, last_scored_at, v.row_ord, v.loaded_at, v.age, v.bmi, v.ahi, v AS whole
    FROM asked JOIN visits v ON v.subject_id = asked.subject_id AND v.visit_no IS NOT DISTINCT FROM asked.visit_no
), cleared AS (
    SELECT * EXCLUDE (whole), struct_update(whole, row_ord := NULL, loaded_at := NULL) AS content FROM rows
), then_row AS (
    SELECT * FROM cleared WHERE loaded_at <= last_scored_at
    QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY loaded_at DESC, row_ord DESC) = 1
), now_row AS (
    SELECT recording_id, content FROM cleared
    QUALIFY row_number() OVER (PARTITION BY recording_id ORDER BY loaded_at DESC, row_ord DESC) = 1
)
SELECT asked.recording_id, subject_id, visit_no, asked.last_scored_at, row_ord AS visit_row_ord, loaded_at AS visit_loaded_at, age, bmi, ahi,
       CASE WHEN row_ord IS NOT NULL THEN t.content IS DISTINCT FROM n.content END AS changed_since
FROM asked LEFT JOIN then_row t USING (recording_id) LEFT JOIN now_row n USING (recording_id)
