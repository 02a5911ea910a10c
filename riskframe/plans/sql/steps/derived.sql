-- Reads the relation "amounts". Dividing a double by zero gives infinity or NaN.
SELECT
    COLUMNS(lambda name: name NOT LIKE '%amt_' AND name != 'target'),
    nullif(bill_amt1 / limit_bal, 'NaN') AS bill_amt1_limit_bal_ratio,
    nullif(bill_amt2 / limit_bal, 'NaN') AS bill_amt2_limit_bal_ratio,
    nullif(bill_amt3 / limit_bal, 'NaN') AS bill_amt3_limit_bal_ratio,
    nullif(bill_amt4 / limit_bal, 'NaN') AS bill_amt4_limit_bal_ratio,
    nullif(bill_amt5 / limit_bal, 'NaN') AS bill_amt5_limit_bal_ratio,
    nullif(bill_amt6 / limit_bal, 'NaN') AS bill_amt6_limit_bal_ratio,
    if(bill_amt1 = 0, -pay_amt1, if(pay_amt1 = 0, 0, pay_amt1 / bill_amt1)) AS pay_amt1_bill_amt1_ratio,
    if(bill_amt2 = 0, -pay_amt2, if(pay_amt2 = 0, 0, pay_amt2 / bill_amt2)) AS pay_amt2_bill_amt2_ratio,
    if(bill_amt3 = 0, -pay_amt3, if(pay_amt3 = 0, 0, pay_amt3 / bill_amt3)) AS pay_amt3_bill_amt3_ratio,
    if(bill_amt4 = 0, -pay_amt4, if(pay_amt4 = 0, 0, pay_amt4 / bill_amt4)) AS pay_amt4_bill_amt4_ratio,
    if(bill_amt5 = 0, -pay_amt5, if(pay_amt5 = 0, 0, pay_amt5 / bill_amt5)) AS pay_amt5_bill_amt5_ratio,
    if(bill_amt6 = 0, -pay_amt6, if(pay_amt6 = 0, 0, pay_amt6 / bill_amt6)) AS pay_amt6_bill_amt6_ratio,
    len([bill FOR bill IN [bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, bill_amt6] IF bill < 0])::INTEGER
        AS num_overpays,
    greatest(bill_amt1 - pay_amt1, 0) AS payment_delay_amt1,
    greatest(bill_amt2 - pay_amt2, 0) AS payment_delay_amt2,
    greatest(bill_amt3 - pay_amt3, 0) AS payment_delay_amt3,
    greatest(bill_amt4 - pay_amt4, 0) AS payment_delay_amt4,
    greatest(bill_amt5 - pay_amt5, 0) AS payment_delay_amt5,
    greatest(bill_amt6 - pay_amt6, 0) AS payment_delay_amt6,
    if(pay_amt1 = 0, 0, (pay_amt2 - pay_amt1) / pay_amt1) AS payment_change_rate_amt1_amt2,
    if(pay_amt2 = 0, 0, (pay_amt3 - pay_amt2) / pay_amt2) AS payment_change_rate_amt2_amt3,
    if(pay_amt3 = 0, 0, (pay_amt4 - pay_amt3) / pay_amt3) AS payment_change_rate_amt3_amt4,
    if(pay_amt4 = 0, 0, (pay_amt5 - pay_amt4) / pay_amt4) AS payment_change_rate_amt4_amt5,
    if(pay_amt5 = 0, 0, (pay_amt6 - pay_amt5) / pay_amt5) AS payment_change_rate_amt5_amt6,
    if(bill_amt1 = 0, 0, (bill_amt2 - bill_amt1) / bill_amt1) AS bill_change_rate_amt1_amt2,
    if(bill_amt2 = 0, 0, (bill_amt3 - bill_amt2) / bill_amt2) AS bill_change_rate_amt2_amt3,
    if(bill_amt3 = 0, 0, (bill_amt4 - bill_amt3) / bill_amt3) AS bill_change_rate_amt3_amt4,
    if(bill_amt4 = 0, 0, (bill_amt5 - bill_amt4) / bill_amt4) AS bill_change_rate_amt4_amt5,
    if(bill_amt5 = 0, 0, (bill_amt6 - bill_amt5) / bill_amt5) AS bill_change_rate_amt5_amt6,
    coalesce(list_sum([pay_amt1, pay_amt2, pay_amt3, pay_amt4, pay_amt5, pay_amt6]), 0) AS total_payment,
    target
FROM amounts
