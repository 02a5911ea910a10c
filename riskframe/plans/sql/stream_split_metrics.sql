WITH counts AS (SELECT model_name, split, tn, fp, fn, tp FROM {{confusion_matrix}})
SELECT * FROM {{steps/metrics}}
