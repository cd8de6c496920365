-- Monthly rewards and share of each self-reported continent.
WITH pload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY storage_provider_id
            ORDER BY updated_at DESC NULLS LAST, owner_id IS NULL, owner_id) AS rn
        FROM providers) WHERE rn = 1
), g AS (
    SELECT CAST(date_trunc('month', d.date) AS DATE) AS month, p.continent,
           SUM(d.block_rewards_fil) AS rewards, COUNT(DISTINCT d.storage_provider_id) AS providers
    FROM provider_daily d JOIN pload p ON d.storage_provider_id = p.storage_provider_id
    GROUP BY 1, 2
)
SELECT strftime(month, '%Y-%m') AS month, continent, rewards,
       100 * rewards / NULLIF(SUM(rewards) OVER (PARTITION BY month), 0) AS share,
       CAST(providers AS BIGINT) AS providers
FROM g
