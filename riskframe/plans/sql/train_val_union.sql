SELECT id, if(split = 'test', 'test', 'train') AS split, split AS origin, * EXCLUDE (id, split) FROM {{steps/cohort}}
