-- Reads the relation "coded".
SELECT
    * EXCLUDE (sex, marriage, education, target),
    if(sex = 1, 1, 0) AS is_male,
    if(marriage = 1, 1, 0) AS is_married,
    if(marriage = 2, 1, 0) AS is_single,
    if(education = 1, 1, 0) AS graduate_school_education,
    if(education = 2, 1, 0) AS university_education,
    if(education = 3, 1, 0) AS high_school_education,
    target
FROM coded
