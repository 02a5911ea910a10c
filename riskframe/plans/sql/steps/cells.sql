-- One row per account and feature of the relation "wide".
SELECT *
FROM (SELECT id, split, target, COLUMNS(* EXCLUDE (id, split, target))::DOUBLE FROM wide)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, split, target))))
