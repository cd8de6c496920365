-- Blocks whose first delivery came after their day closed.
WITH bload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY block_cid) AS deliveries,
               ROW_NUMBER() OVER (PARTITION BY block_cid ORDER BY received_at) AS rn
        FROM won_blocks) WHERE rn = 1
)
SELECT block_cid, storage_provider_id, block_time, received_at,
       (epoch_us(received_at) - epoch_us(block_time)) / 3.6e9 AS delay_h
FROM bload WHERE timezone('UTC', received_at) >= CAST(timezone('UTC', block_time) AS DATE) + INTERVAL 3 DAY
