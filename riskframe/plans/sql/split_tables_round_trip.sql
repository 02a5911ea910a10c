SELECT * FROM {{steps/cohort}}
