WITH wide AS {{steps/cohort}}
SELECT model_name, id, split, score, prediction FROM {{steps/tree_scores}} JOIN wide USING (id)
