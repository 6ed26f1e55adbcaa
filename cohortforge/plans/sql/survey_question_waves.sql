-- Wave label of every survey column.
SELECT column_name AS question, 'S' || nullif(regexp_extract(column_name, '_s([0-9]+)', 1), '') AS harm_visit
FROM (DESCRIBE mailed_survey)
