-- Blocks, wins, rewards and null-reward blocks per UTC day and provider, each block once.
WITH bload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY block_cid) AS deliveries,
               ROW_NUMBER() OVER (PARTITION BY block_cid ORDER BY received_at) AS rn
        FROM won_blocks) WHERE rn = 1
)
SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, storage_provider_id,
       CAST(COUNT(*) AS BIGINT) AS blocks, CAST(SUM(win_count) AS BIGINT) AS wins,
       SUM(reward_fil) AS rewards,
       CAST(COUNT(*) FILTER (WHERE reward_fil IS NULL) AS BIGINT) AS null_rewards
FROM bload GROUP BY 1, 2
