-- Active, new and gone owners per calendar month.
WITH joined AS (
    SELECT d.date, d.storage_provider_id, s.owner_id, d.block_rewards_fil
    FROM provider_daily d JOIN providers s ON d.storage_provider_id = s.storage_provider_id
), monthly AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, owner_id,
           SUM(block_rewards_fil) AS rewards
    FROM joined GROUP BY 1, 2
), life AS (
    SELECT owner_id, MIN(month) AS first_m, MAX(month) AS last_m FROM monthly GROUP BY owner_id
), span AS (
    SELECT CAST(m AS DATE) AS month
    FROM (SELECT MIN(month) AS lo, MAX(month) AS hi FROM monthly) b,
         generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(m)
)
SELECT strftime(s.month, '%Y-%m') AS month,
       CAST((SELECT COUNT(*) FROM monthly m WHERE m.month = s.month) AS BIGINT) AS active_owners,
       CAST((SELECT COUNT(*) FROM life l WHERE l.first_m = s.month) AS BIGINT) AS new_owners,
       CAST((SELECT COUNT(*) FROM life l WHERE l.last_m = s.month - INTERVAL 1 MONTH) AS BIGINT)
           AS gone_owners
FROM span s
