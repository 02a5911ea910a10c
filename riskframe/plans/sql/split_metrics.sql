SELECT model_name, split, tn + fp + fn + tp AS n_rows, COLUMNS('_score$') FROM {{stream_split_metrics}}
