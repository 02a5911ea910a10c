SELECT
    id,
    if(row_number() OVER (ORDER BY id DESC) <= (15 * count(*) OVER () + 99) // 100, 'test', 'train') AS split,
    target
FROM {{normalize_schema}}
WHERE target IN (0, 1)
