-- Epochs without a block on every UTC day between the first and the last block day.
WITH per AS (
    SELECT CAST(timezone('UTC', block_time) AS DATE) AS date,
           COUNT(DISTINCT epoch) AS epochs, COUNT(DISTINCT block_cid) AS blocks
    FROM won_blocks GROUP BY 1
), span AS (
    SELECT CAST(d AS DATE) AS date
    FROM (SELECT MIN(date) AS lo, MAX(date) AS hi FROM per) b,
         generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
)
SELECT s.date, CAST(coalesce(p.epochs, 0) AS BIGINT) AS epochs_with_blocks,
       CAST(2880 - coalesce(p.epochs, 0) AS BIGINT) AS empty_epochs,
       CAST(coalesce(p.blocks, 0) AS BIGINT) AS blocks
FROM span s LEFT JOIN per p ON s.date = p.date
