-- Class flags per deduplicated drugs visit: 1 if any mapped drug is taken, 0 if all mapped flags are known.
WITH d AS (
    SELECT * EXCLUDE (row_ord) FROM visit_drugs
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
), l AS (
    SELECT * FROM d UNPIVOT INCLUDE NULLS (flag FOR drug IN (COLUMNS('^dr')))
), m AS (
    SELECT DISTINCT lower(drug) AS drug, class FROM drug_classes
)
SELECT subject_id, visit_no, class,
       CAST(CASE WHEN bool_or(flag = 1) THEN 1 WHEN bool_and(flag IS NOT NULL) THEN 0 END AS INTEGER) AS flag
FROM l JOIN m ON lower(l.drug) = m.drug
GROUP BY subject_id, visit_no, class
