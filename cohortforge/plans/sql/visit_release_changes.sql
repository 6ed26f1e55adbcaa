-- Visit table as loaded up to the midpoint of its first and last load times compared with the
-- table as loaded now: keys only in the new snapshot, and every changed cell as text.
WITH cut AS (
    SELECT make_timestamp(CAST(floor((epoch_us(min(loaded_at)) + epoch_us(max(loaded_at))) / 2) AS BIGINT)) AS c
    FROM visits
), nw AS (
    SELECT * EXCLUDE (row_ord, loaded_at) FROM visits
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY loaded_at DESC, row_ord DESC) = 1
), od AS (
    SELECT * EXCLUDE (row_ord, loaded_at) FROM visits WHERE loaded_at <= (SELECT c FROM cut)
    QUALIFY row_number() OVER (PARTITION BY subject_id, visit_no ORDER BY loaded_at DESC, row_ord DESC) = 1
), ln AS (
    SELECT * FROM (SELECT subject_id, visit_no, CAST(COLUMNS(* EXCLUDE (subject_id, visit_no)) AS VARCHAR) FROM nw)
    UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (subject_id, visit_no))))
), lo AS (
    SELECT * FROM (SELECT subject_id, visit_no, CAST(COLUMNS(* EXCLUDE (subject_id, visit_no)) AS VARCHAR) FROM od)
    UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS(* EXCLUDE (subject_id, visit_no))))
)
SELECT subject_id, visit_no, 'added' AS change, CAST(NULL AS VARCHAR) AS "column", CAST(NULL AS VARCHAR) AS old_value,
       CAST(NULL AS VARCHAR) AS new_value
FROM nw WHERE NOT EXISTS (SELECT 1 FROM od WHERE od.subject_id IS NOT DISTINCT FROM nw.subject_id
                                            AND od.visit_no IS NOT DISTINCT FROM nw.visit_no)
UNION ALL
SELECT ln.subject_id, ln.visit_no, 'changed', ln.col,
       CASE WHEN lo.val = 'nan' THEN 'NaN' ELSE lo.val END, CASE WHEN ln.val = 'nan' THEN 'NaN' ELSE ln.val END
FROM ln JOIN lo ON ln.subject_id IS NOT DISTINCT FROM lo.subject_id AND ln.visit_no IS NOT DISTINCT FROM lo.visit_no
               AND ln.col = lo.col
WHERE ln.val IS DISTINCT FROM lo.val
