-- Every line of the extracts with its status and its parsed values.
WITH fields AS (
    SELECT *, [
        CASE WHEN field NOT IN ('', 'NA', 'NaN') THEN field END
        FOR field IN [
            regexp_replace(trim(raw, ' ' || chr(13)), '(?s)^"(.*)"$', '\1') FOR raw IN string_split(line, ',')
        ]
    ] AS texts
    FROM account_csv_lines
), numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(text AS DOUBLE) END
        FOR text IN texts
    ] AS n
    FROM fields
), checked AS (
    SELECT *, list_bool_and([
        texts[i] IS NULL OR coalesce(isfinite(n[i]) AND CASE
            WHEN i = 2 OR i BETWEEN 13 AND 24 THEN true
            WHEN i = 1 THEN try_cast(texts[i] AS DECIMAL(38, 18)) = try_cast(texts[i] AS BIGINT)
            WHEN i = 25 THEN n[i] IN (0, 1)
            ELSE n[i] = try_cast(n[i] AS INTEGER)
        END, false)
        FOR i IN range(1, 26)
    ]) AS is_readable
    FROM numbers
)
SELECT
    line_id,
    file_name,
    CASE
        WHEN line_no = 1 OR line IS NULL OR trim(line, ' ' || chr(13)) = '' THEN 'ignored'
        WHEN len(texts) != 25 THEN 'wrong_width'
        WHEN texts[1] IS NULL OR NOT is_readable THEN 'bad_value'
        ELSE 'accepted'
    END AS status,
    try_cast(texts[1] AS BIGINT) AS id,
    n[2] AS limit_bal, try_cast(n[3] AS INTEGER) AS sex,
    try_cast(n[4] AS INTEGER) AS education, try_cast(n[5] AS INTEGER) AS marriage,
    try_cast(n[6] AS INTEGER) AS age, try_cast(n[7] AS INTEGER) AS pay_1,
    try_cast(n[8] AS INTEGER) AS pay_2, try_cast(n[9] AS INTEGER) AS pay_3,
    try_cast(n[10] AS INTEGER) AS pay_4, try_cast(n[11] AS INTEGER) AS pay_5,
    try_cast(n[12] AS INTEGER) AS pay_6, n[13] AS bill_amt1,
    n[14] AS bill_amt2, n[15] AS bill_amt3,
    n[16] AS bill_amt4, n[17] AS bill_amt5,
    n[18] AS bill_amt6, n[19] AS pay_amt1,
    n[20] AS pay_amt2, n[21] AS pay_amt3,
    n[22] AS pay_amt4, n[23] AS pay_amt5,
    n[24] AS pay_amt6, try_cast(n[25] AS INTEGER) AS target
FROM checked
