-- Pregnancies per kept visit: sum of reports over the participant's visits up to this one.
WITH v AS (
    SELECT subject_id, visit_no, (CASE WHEN isnan(num_preg_report) THEN NULL ELSE num_preg_report END) AS r FROM visits
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
)
SELECT a.subject_id, a.visit_no,
       CASE WHEN a.visit_no IS NOT NULL THEN
           (SELECT sum(b.r) FROM v b WHERE b.subject_id = a.subject_id AND b.visit_no <= a.visit_no) END AS num_pregnancies
FROM v a
