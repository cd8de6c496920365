-- First and last active date, active and rewarded days, and total rewards of every owner.
WITH joined AS (
    SELECT d.date, d.storage_provider_id, s.owner_id, d.block_rewards_fil
    FROM provider_daily d JOIN providers s ON d.storage_provider_id = s.storage_provider_id
), od AS (
    SELECT date, owner_id, SUM(block_rewards_fil) AS rewards FROM joined GROUP BY 1, 2
)
SELECT owner_id, MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(COUNT(*) AS BIGINT) AS active_days,
       CAST(COUNT(*) FILTER (WHERE rewards > 0) AS BIGINT) AS rewarded_days,
       SUM(rewards) AS total_rewards
FROM od GROUP BY owner_id
