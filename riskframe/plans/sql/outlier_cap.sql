WITH wide AS {{steps/cohort}}, cells AS (
    SELECT *, feature SIMILAR TO 'limit_bal|pay_amt.' AS is_capped, false AS is_scaled
    FROM {{steps/cells}}
)
SELECT wide.* REPLACE (
    treated['limit_bal'] AS limit_bal, treated['pay_amt1'] AS pay_amt1,
    treated['pay_amt2'] AS pay_amt2, treated['pay_amt3'] AS pay_amt3,
    treated['pay_amt4'] AS pay_amt4, treated['pay_amt5'] AS pay_amt5,
    treated['pay_amt6'] AS pay_amt6
)
FROM wide JOIN {{steps/treated}} USING (id, split)
