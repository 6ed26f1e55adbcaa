-- Sex, race and ever-smoker labels of the visit codes.
SELECT row_ord,
    CASE sex WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' WHEN '.' THEN 'not reported' END AS harm_sex,
    CASE race WHEN 0 THEN 'asian' WHEN 1 THEN 'black or african american' WHEN 2 THEN 'hispanic'
              WHEN 3 THEN 'american indian or alaska native' WHEN 5 THEN 'white' END AS harm_race,
    CASE smoke WHEN 'N' THEN 'no' WHEN 'Y' THEN 'yes' END AS harm_ever_smoker
FROM visits
