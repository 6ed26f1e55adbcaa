-- Sex and race of the matching deduplicated visit on every nap-test row.
WITH v AS (
    SELECT subject_id, visit_no, nullif(sex, '') AS sex, race FROM visits
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
)
SELECT m.row_ord, m.subject_id, m.visit_no, v.sex, v.race
FROM mslt m LEFT JOIN v ON m.subject_id IS NOT DISTINCT FROM v.subject_id AND m.visit_no IS NOT DISTINCT FROM v.visit_no
