-- Participants free of diabetes at their first answered visit: whether they reported it later.
WITH kept AS (
    SELECT subject_id, visit_no, diabetes_ynd, psg_date FROM visits
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
), told AS (
    SELECT * FROM kept WHERE visit_no IS NOT NULL AND diabetes_ynd IN ('Y', 'N')
), base AS (
    SELECT * FROM told QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY visit_no) = 1
), later AS (
    SELECT told.* FROM told JOIN base USING (subject_id)
    WHERE base.diabetes_ynd = 'N' AND told.visit_no > base.visit_no
), ends AS (
    SELECT * FROM later
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY diabetes_ynd DESC,
                               CASE WHEN diabetes_ynd = 'Y' THEN visit_no ELSE -visit_no END) = 1
)
SELECT subject_id, base.visit_no AS first_visit_no, ends.visit_no AS end_visit_no, ends.diabetes_ynd = 'Y' AS incident,
       date_diff('day', base.psg_date, ends.psg_date) / 365.25::DOUBLE AS followup_years
FROM base JOIN ends USING (subject_id)
