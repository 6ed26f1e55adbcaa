-- Kaplan-Meier estimate of the share free of diabetes, by apnea at the first visit.
WITH kept AS (
    SELECT subject_id, visit_no, diabetes_ynd, psg_date, ahi FROM visits
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
), told AS (
    SELECT * FROM kept WHERE visit_no IS NOT NULL AND diabetes_ynd IN ('Y', 'N')
), base AS (
    SELECT * FROM told QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY visit_no) = 1
), ends AS (
    SELECT told.* FROM told JOIN base USING (subject_id) WHERE base.diabetes_ynd = 'N' AND told.visit_no > base.visit_no
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY told.diabetes_ynd DESC,
                               CASE WHEN told.diabetes_ynd = 'Y' THEN told.visit_no ELSE -told.visit_no END) = 1
), spans AS (
    SELECT CASE WHEN NOT isnan(base.ahi) THEN base.ahi >= 15 END AS high_ahi, ends.diabetes_ynd = 'Y' AS incident,
           date_diff('day', base.psg_date, ends.psg_date)::INTEGER AS days
    FROM base JOIN ends USING (subject_id) WHERE base.psg_date <= ends.psg_date
), risk AS (
    SELECT high_ahi, days, count(*) FILTER (incident) AS n_events,
           sum(count(*)) OVER (PARTITION BY high_ahi ORDER BY days DESC)::BIGINT AS at_risk
    FROM spans GROUP BY high_ahi, days
)
SELECT high_ahi, days, at_risk, n_events, (SELECT product(1 - r.n_events / r.at_risk) FROM risk r
       WHERE r.high_ahi IS NOT DISTINCT FROM risk.high_ahi AND r.days <= risk.days) AS free_share
FROM risk WHERE n_events > 0
