WITH amounts AS {{steps/cohort}}
SELECT * FROM {{steps/derived}}
