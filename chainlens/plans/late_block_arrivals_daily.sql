-- Deliveries, distinct blocks, repeats and blocks first arriving over an hour late, per day.
WITH bload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY block_cid) AS deliveries,
               ROW_NUMBER() OVER (PARTITION BY block_cid ORDER BY received_at) AS rn
        FROM won_blocks) WHERE rn = 1
)
SELECT CAST(timezone('UTC', block_time) AS DATE) AS date,
       CAST(SUM(deliveries) AS BIGINT) AS deliveries, CAST(COUNT(*) AS BIGINT) AS blocks,
       CAST(SUM(deliveries) - COUNT(*) AS BIGINT) AS repeats,
       CAST(COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(block_time) > 3600000000)
            AS BIGINT) AS late_blocks,
       MAX((epoch_us(received_at) - epoch_us(block_time)) / 1e6) AS max_delay_s
FROM bload GROUP BY 1
