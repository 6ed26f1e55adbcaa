-- Each visit compared with the one before it of the same participant.
WITH kept AS (
    SELECT subject_id, visit_no, psg_date,
           CASE WHEN NOT isnan(bmi) THEN bmi END AS bmi, CASE WHEN NOT isnan(sbp_mean) THEN sbp_mean END AS sbp_mean,
           CASE WHEN NOT isnan(dbp_mean) THEN dbp_mean END AS dbp_mean, CASE WHEN NOT isnan(ahi) THEN ahi END AS ahi,
           CASE WHEN NOT isnan(tst) THEN tst END AS tst, CASE WHEN NOT isnan(se) THEN se END AS se,
           CASE WHEN NOT isnan(waso) THEN waso END AS waso
    FROM visits WHERE visit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
), pairs AS (
    SELECT b.subject_id, b.visit_no, max(a.visit_no) AS prev_visit_no
    FROM kept a JOIN kept b ON a.subject_id = b.subject_id AND a.visit_no < b.visit_no GROUP BY ALL
)
SELECT p.subject_id, p.visit_no, p.prev_visit_no,
       date_diff('day', a.psg_date, b.psg_date) / 365.25::DOUBLE AS years_between,
       b.bmi - a.bmi AS bmi_change, b.sbp_mean - a.sbp_mean AS sbp_mean_change,
       b.dbp_mean - a.dbp_mean AS dbp_mean_change, b.ahi - a.ahi AS ahi_change, b.tst - a.tst AS tst_change,
       b.se - a.se AS se_change, b.waso - a.waso AS waso_change
FROM pairs p
JOIN kept a ON a.subject_id = p.subject_id AND a.visit_no = p.prev_visit_no
JOIN kept b ON b.subject_id = p.subject_id AND b.visit_no = p.visit_no
