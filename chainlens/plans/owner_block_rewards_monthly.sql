-- Blocks, wins, rewards and share of the month's wins per owner and month.
WITH bload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY block_cid) AS deliveries,
               ROW_NUMBER() OVER (PARTITION BY block_cid ORDER BY received_at) AS rn
        FROM won_blocks) WHERE rn = 1
), pload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY storage_provider_id
            ORDER BY updated_at DESC NULLS LAST, owner_id IS NULL, owner_id) AS rn
        FROM providers) WHERE rn = 1
), g AS (
    SELECT CAST(date_trunc('month', timezone('UTC', b.block_time)) AS DATE) AS month, p.owner_id,
           COUNT(*) AS blocks, SUM(b.win_count) AS wins, SUM(b.reward_fil) AS rewards
    FROM bload b JOIN pload p ON b.storage_provider_id = p.storage_provider_id GROUP BY 1, 2
)
SELECT strftime(month, '%Y-%m') AS month, owner_id, CAST(blocks AS BIGINT) AS blocks,
       CAST(wins AS BIGINT) AS wins, rewards,
       100.0 * wins / SUM(wins) OVER (PARTITION BY month) AS win_share
FROM g
