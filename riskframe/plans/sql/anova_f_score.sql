WITH wide AS {{steps/cohort}}
SELECT * FROM {{steps/anova}}
