-- Hourly wins and blocks per owner, counting blocks first delivered within six hours of their hour.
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
)
SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', b.block_time))) AS window_start,
       p.owner_id,
       CAST(SUM(b.win_count) AS BIGINT) AS wins, CAST(COUNT(*) AS BIGINT) AS blocks
FROM bload b JOIN pload p ON b.storage_provider_id = p.storage_provider_id
WHERE timezone('UTC', b.received_at)
      < time_bucket(INTERVAL 1 HOUR, timezone('UTC', b.block_time)) + INTERVAL 7 HOUR
GROUP BY 1, 2
