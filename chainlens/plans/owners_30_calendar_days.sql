-- Distinct owners (and rewarded owners) over the 30 calendar days ending at each date.
WITH joined AS (
    SELECT d.date, d.storage_provider_id, s.owner_id, d.block_rewards_fil
    FROM provider_daily d JOIN providers s ON d.storage_provider_id = s.storage_provider_id
), od AS (
    SELECT date, owner_id, SUM(block_rewards_fil) AS rewards FROM joined GROUP BY 1, 2
), days AS (SELECT DISTINCT date FROM od),
per AS (
    SELECT d.date, o.owner_id, SUM(o.rewards) AS rewards
    FROM days d JOIN od o ON o.date BETWEEN d.date - INTERVAL 29 DAY AND d.date
    GROUP BY d.date, o.owner_id
)
SELECT date, CAST(COUNT(*) AS BIGINT) AS owners_30d,
       CAST(COUNT(*) FILTER (WHERE rewards > 0) AS BIGINT) AS rewarded_30d
FROM per GROUP BY date
