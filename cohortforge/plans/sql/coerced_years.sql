-- Free-text year answers as numbers; text that is not a decimal number gives NULL.
SELECT row_ord, subject_id, visit_no,
    CASE WHEN regexp_full_match(trim(apnea_year), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(apnea_year) AS DOUBLE) END AS apnea_year,
    CASE WHEN regexp_full_match(trim(apnea_treatment_year), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(apnea_treatment_year) AS DOUBLE) END AS apnea_treatment_year,
    CASE WHEN regexp_full_match(trim(reproductive_surg_year), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(trim(reproductive_surg_year) AS DOUBLE) END AS reproductive_surg_year
FROM visits
