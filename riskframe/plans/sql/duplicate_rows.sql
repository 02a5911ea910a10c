SELECT id, n_copies, n_copies - 1 AS n_extra
FROM (
    SELECT id, if(isnan(COLUMNS(* EXCLUDE (id))), NULL, COLUMNS(* EXCLUDE (id))), count(*) AS n_copies
    FROM card_accounts
    GROUP BY ALL
)
WHERE n_copies > 1
