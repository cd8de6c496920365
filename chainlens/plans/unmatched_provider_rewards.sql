-- Reward rows of providers without an ownership record, per provider.
SELECT storage_provider_id, CAST(COUNT(*) AS BIGINT) AS row_count,
       SUM(block_rewards_fil) AS rewards, MIN(date) AS first_date, MAX(date) AS last_date
FROM provider_daily d
WHERE NOT EXISTS (SELECT 1 FROM providers s WHERE s.storage_provider_id = d.storage_provider_id)
GROUP BY storage_provider_id
