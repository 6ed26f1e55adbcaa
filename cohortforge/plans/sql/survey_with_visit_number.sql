-- Every survey row with visit number 0 inserted after agency.
SELECT subject_id, agency, 0 AS visit_no, * EXCLUDE (subject_id, agency) FROM mailed_survey
