-- Monthly mean network power and its percent change from the previous calendar month.
WITH netload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY date) AS records,
               ROW_NUMBER() OVER (PARTITION BY date ORDER BY updated_at DESC NULLS LAST,
                   locked_fil DESC NULLS LAST, pledge_collateral_fil DESC NULLS LAST,
                   circulating_supply_fil DESC NULLS LAST, block_rewards_fil DESC NULLS LAST,
                   raw_power_eib DESC NULLS LAST, quality_adj_power_eib DESC NULLS LAST) AS rn
        FROM network_daily) WHERE rn = 1
), m AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, AVG(raw_power_eib) AS raw_power_eib,
           AVG(quality_adj_power_eib) AS quality_adj_power_eib, COUNT(*) AS days
    FROM netload GROUP BY 1
)
SELECT strftime(c.month, '%Y-%m') AS month, c.raw_power_eib, c.quality_adj_power_eib,
       100.0 * (c.raw_power_eib - p.raw_power_eib) / NULLIF(p.raw_power_eib, 0) AS raw_growth_pct,
       100.0 * (c.quality_adj_power_eib - p.quality_adj_power_eib)
           / NULLIF(p.quality_adj_power_eib, 0) AS qa_growth_pct,
       CAST(c.days AS BIGINT) AS days
FROM m c LEFT JOIN m p ON p.month = c.month - INTERVAL 1 MONTH
