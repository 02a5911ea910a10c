WITH coded AS {{steps/cohort}}
SELECT * FROM {{steps/flags}}
