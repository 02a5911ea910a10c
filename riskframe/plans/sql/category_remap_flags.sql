SELECT
    * EXCLUDE (sex, marriage, target)
    REPLACE (CASE WHEN education IN (1, 2, 3) THEN education WHEN education IN (0, 4, 5, 6) THEN 4 END AS education),
    if(sex = 1, 1, 0) AS is_male,
    if(marriage = 1, 1, 0) AS is_married,
    if(marriage = 2, 1, 0) AS is_single,
    target
FROM {{steps/cohort}}
