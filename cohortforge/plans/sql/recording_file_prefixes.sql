-- Recording file prefix of each visit row.
SELECT row_ord, subject_id, visit_no,
    'cohort-visit' || CAST(visit_no AS VARCHAR) || '-' || CAST(subject_id AS VARCHAR) AS harm_file_prefix
FROM visits
