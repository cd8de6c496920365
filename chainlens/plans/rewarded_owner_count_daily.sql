-- Owners with positive rewards versus all owner groups, per day.
WITH joined AS (
    SELECT d.date, d.storage_provider_id, s.owner_id, d.block_rewards_fil
    FROM provider_daily d JOIN providers s ON d.storage_provider_id = s.storage_provider_id
), od AS (
    SELECT date, owner_id, SUM(block_rewards_fil) AS rewards FROM joined GROUP BY 1, 2
)
SELECT date, CAST(COUNT(*) AS BIGINT) AS owners,
       CAST(COUNT(*) FILTER (WHERE rewards > 0) AS BIGINT) AS rewarded_owners,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE rewards > 0) AS BIGINT) AS idle_owners
FROM od GROUP BY date
