-- Provider-days reported with at least two distinct reward values, first and last values.
WITH g AS (
    SELECT date, storage_provider_id, COUNT(*) AS row_count,
           COUNT(DISTINCT ROW(block_rewards_fil)) AS versions,
           MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
    FROM provider_daily GROUP BY 1, 2
), firsts AS (
    SELECT date, storage_provider_id, block_rewards_fil AS first_reward FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY date, storage_provider_id
                   ORDER BY loaded_at ASC, block_rewards_fil ASC NULLS FIRST) AS rn
        FROM provider_daily) WHERE rn = 1
), lasts AS (
    SELECT date, storage_provider_id, block_rewards_fil AS last_reward FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY date, storage_provider_id
                   ORDER BY loaded_at DESC, block_rewards_fil DESC NULLS LAST) AS rn
        FROM provider_daily) WHERE rn = 1
)
SELECT g.date, g.storage_provider_id, CAST(g.row_count AS BIGINT) AS row_count,
       CAST(g.versions AS BIGINT) AS versions, f.first_reward, l.last_reward,
       g.first_loaded_at, g.last_loaded_at
FROM g JOIN firsts f ON g.date IS NOT DISTINCT FROM f.date
                    AND g.storage_provider_id IS NOT DISTINCT FROM f.storage_provider_id
       JOIN lasts l ON g.date IS NOT DISTINCT FROM l.date
                   AND g.storage_provider_id IS NOT DISTINCT FROM l.storage_provider_id
WHERE g.versions >= 2
