WITH wide AS (
    SELECT cohort.*, num_overpays, total_payment, payment_delay_amt1, payment_delay_amt2
    FROM {{steps/cohort}} cohort JOIN {{engineered_features}} USING (id)
), cells AS (
    SELECT *, feature SIMILAR TO 'limit_bal|total_payment|payment_delay_amt.' AS is_capped, true AS is_scaled
    FROM {{steps/cells}}
)
SELECT
    id, split,
    treated['limit_bal'] AS limit_bal, treated['pay_1'] AS pay_1,
    treated['pay_2'] AS pay_2, treated['pay_3'] AS pay_3,
    treated['pay_4'] AS pay_4, treated['pay_5'] AS pay_5,
    treated['pay_6'] AS pay_6, treated['bill_amt1'] AS bill_amt1,
    treated['bill_amt2'] AS bill_amt2, treated['bill_amt4'] AS bill_amt4,
    treated['pay_amt1'] AS pay_amt1, treated['pay_amt2'] AS pay_amt2,
    treated['pay_amt3'] AS pay_amt3, treated['num_overpays'] AS num_overpays,
    treated['total_payment'] AS total_payment, treated['payment_delay_amt1'] AS payment_delay_amt1,
    treated['payment_delay_amt2'] AS payment_delay_amt2,
    target
FROM wide JOIN {{steps/treated}} USING (id, split)
