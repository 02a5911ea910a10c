SELECT id, target, count(*) OVER () / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
FROM split_accounts
WHERE split = 'train'
