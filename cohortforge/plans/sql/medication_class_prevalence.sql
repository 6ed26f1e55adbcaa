-- Share of deduplicated drugs visits taking each medication class.
WITH d AS (
    SELECT * EXCLUDE (row_ord) FROM visit_drugs
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY row_ord) = 1
), l AS (
    SELECT * FROM d UNPIVOT INCLUDE NULLS (flag FOR drug IN (COLUMNS('^dr')))
), m AS (
    SELECT DISTINCT lower(drug) AS drug, class FROM drug_classes
), f AS (
    SELECT subject_id, visit_no, class,
           CASE WHEN bool_or(flag = 1) THEN 1 WHEN bool_and(flag IS NOT NULL) THEN 0 END AS flag
    FROM l JOIN m ON lower(l.drug) = m.drug
    GROUP BY subject_id, visit_no, class
)
SELECT class, count(*) FILTER (WHERE flag = 1) AS n_taking, count(flag) AS n_known,
       CASE WHEN count(flag) > 0 THEN 100.0 * count(*) FILTER (WHERE flag = 1) / count(flag) END AS pct
FROM f GROUP BY class
