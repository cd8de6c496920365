-- Per closed day, top-1/5/10 owner shares of the counted wins.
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
), w AS (
    SELECT CAST(timezone('UTC', b.block_time) AS DATE) AS date, p.owner_id, SUM(b.win_count) AS wins
    FROM bload b JOIN pload p ON b.storage_provider_id = p.storage_provider_id
    WHERE timezone('UTC', b.received_at) < CAST(timezone('UTC', b.block_time) AS DATE) + INTERVAL 3 DAY
    GROUP BY 1, 2
), r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY wins DESC, owner_id ASC NULLS LAST) AS rn,
           100.0 * wins / SUM(wins) OVER (PARTITION BY date) AS share_pct
    FROM w
)
SELECT date, SUM(CASE WHEN rn <= 1 THEN share_pct ELSE 0 END) AS top1,
       SUM(CASE WHEN rn <= 5 THEN share_pct ELSE 0 END) AS top5,
       SUM(CASE WHEN rn <= 10 THEN share_pct ELSE 0 END) AS top10, CAST(COUNT(*) AS BIGINT) AS owners
FROM r GROUP BY date
