-- Per day, the provider with the most wins and its share of the day's wins.
WITH bload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY block_cid) AS deliveries,
               ROW_NUMBER() OVER (PARTITION BY block_cid ORDER BY received_at) AS rn
        FROM won_blocks) WHERE rn = 1
), r AS (
    SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, storage_provider_id,
           SUM(win_count) AS wins
    FROM bload GROUP BY 1, 2
), ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY date ORDER BY wins DESC, storage_provider_id) AS rn,
           SUM(wins) OVER (PARTITION BY date) AS total, COUNT(*) OVER (PARTITION BY date) AS n
    FROM r
)
SELECT date, storage_provider_id AS top_provider, CAST(wins AS BIGINT) AS top_wins,
       CAST(total AS BIGINT) AS total_wins, 100.0 * wins / total AS top_share,
       CAST(n AS BIGINT) AS providers
FROM ordered WHERE rn = 1
