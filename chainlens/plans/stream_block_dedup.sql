-- The block table the streamed de-duplication converges to: one row per block.
SELECT block_cid, epoch, block_time, storage_provider_id, win_count, reward_fil, message_count,
       received_at, CAST(deliveries AS BIGINT) AS deliveries
FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY block_cid) AS deliveries,
           ROW_NUMBER() OVER (PARTITION BY block_cid ORDER BY received_at) AS rn
    FROM won_blocks)
WHERE rn = 1
