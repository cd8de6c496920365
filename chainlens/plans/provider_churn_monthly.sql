-- Providers reporting, newly reporting and no longer reporting per calendar month.
WITH act AS (
    SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month, storage_provider_id
    FROM provider_daily
), firsts AS (
    SELECT storage_provider_id, MIN(month) AS first_m FROM act GROUP BY 1
), span AS (
    SELECT CAST(m AS DATE) AS month
    FROM (SELECT MIN(month) AS lo, MAX(month) AS hi FROM act) b,
         generate_series(b.lo, b.hi, INTERVAL 1 MONTH) g(m)
)
SELECT strftime(s.month, '%Y-%m') AS month,
       CAST((SELECT COUNT(*) FROM act a WHERE a.month = s.month) AS BIGINT) AS active_providers,
       CAST((SELECT COUNT(*) FROM firsts f WHERE f.first_m = s.month) AS BIGINT) AS joined_providers,
       CAST((SELECT COUNT(*) FROM act p WHERE p.month = s.month - INTERVAL 1 MONTH
             AND NOT EXISTS (SELECT 1 FROM act c WHERE c.month = s.month
                             AND c.storage_provider_id = p.storage_provider_id)) AS BIGINT)
           AS left_providers
FROM span s
