-- Per day and provider, blocks that arrived before the day closed (two days after its end).
WITH bload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY block_cid) AS deliveries,
               ROW_NUMBER() OVER (PARTITION BY block_cid ORDER BY received_at) AS rn
        FROM won_blocks) WHERE rn = 1
)
SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, storage_provider_id,
       CAST(COUNT(*) AS BIGINT) AS blocks, CAST(SUM(win_count) AS BIGINT) AS wins,
       SUM(reward_fil) AS rewards
FROM bload WHERE timezone('UTC', received_at) < CAST(timezone('UTC', block_time) AS DATE) + INTERVAL 3 DAY
GROUP BY 1, 2
