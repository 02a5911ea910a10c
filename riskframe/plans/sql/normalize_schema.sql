SELECT DISTINCT * REPLACE (
    if(isnan(limit_bal), NULL, limit_bal) AS limit_bal, if(isnan(bill_amt1), NULL, bill_amt1) AS bill_amt1,
    if(isnan(bill_amt2), NULL, bill_amt2) AS bill_amt2, if(isnan(bill_amt3), NULL, bill_amt3) AS bill_amt3,
    if(isnan(bill_amt4), NULL, bill_amt4) AS bill_amt4, if(isnan(bill_amt5), NULL, bill_amt5) AS bill_amt5,
    if(isnan(bill_amt6), NULL, bill_amt6) AS bill_amt6, if(isnan(pay_amt1), NULL, pay_amt1) AS pay_amt1,
    if(isnan(pay_amt2), NULL, pay_amt2) AS pay_amt2, if(isnan(pay_amt3), NULL, pay_amt3) AS pay_amt3,
    if(isnan(pay_amt4), NULL, pay_amt4) AS pay_amt4, if(isnan(pay_amt5), NULL, pay_amt5) AS pay_amt5,
    if(isnan(pay_amt6), NULL, pay_amt6) AS pay_amt6
)
FROM (SELECT * RENAME (pay_0 AS pay_1, default_payment_next_month AS target) FROM card_accounts)
