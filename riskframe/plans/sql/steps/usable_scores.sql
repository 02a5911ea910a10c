SELECT * FROM model_scores WHERE target IS NOT NULL AND NOT isnan(score)
