WITH wide AS {{category_flags}}, cells AS (
    SELECT *, feature SIMILAR TO 'limit_bal|pay_amt.' AS is_capped, true AS is_scaled
    FROM {{steps/cells}}
)
SELECT wide.* REPLACE (
    treated['limit_bal'] AS limit_bal, treated['pay_1'] AS pay_1,
    treated['pay_2'] AS pay_2, treated['pay_3'] AS pay_3,
    treated['pay_4'] AS pay_4, treated['pay_5'] AS pay_5,
    treated['pay_6'] AS pay_6, treated['bill_amt1'] AS bill_amt1,
    treated['bill_amt2'] AS bill_amt2, treated['bill_amt3'] AS bill_amt3,
    treated['bill_amt4'] AS bill_amt4, treated['bill_amt5'] AS bill_amt5,
    treated['bill_amt6'] AS bill_amt6, treated['pay_amt1'] AS pay_amt1,
    treated['pay_amt2'] AS pay_amt2, treated['pay_amt3'] AS pay_amt3,
    treated['pay_amt4'] AS pay_amt4, treated['pay_amt5'] AS pay_amt5,
    treated['pay_amt6'] AS pay_amt6
)
FROM wide JOIN {{steps/treated}} USING (id, split)
