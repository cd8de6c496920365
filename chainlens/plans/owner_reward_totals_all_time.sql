-- All-time rewards, share, rank and provider count of every owner.
WITH joined AS (
    SELECT d.date, d.storage_provider_id, s.owner_id, d.block_rewards_fil
    FROM provider_daily d JOIN providers s ON d.storage_provider_id = s.storage_provider_id
), o AS (
    SELECT owner_id, SUM(block_rewards_fil) AS rewards,
           COUNT(DISTINCT storage_provider_id) AS providers
    FROM joined GROUP BY owner_id
)
SELECT owner_id, rewards, 100 * rewards / NULLIF(SUM(rewards) OVER (), 0) AS share,
       CAST(ROW_NUMBER() OVER (ORDER BY rewards DESC NULLS LAST, owner_id ASC NULLS LAST)
            AS BIGINT) AS owner_rank,
       CAST(providers AS BIGINT) AS providers
FROM o
