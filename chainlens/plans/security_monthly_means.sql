-- Monthly means of the unrounded daily approximate attack cost, value locked and ratio.
WITH netload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY date) AS records,
               ROW_NUMBER() OVER (PARTITION BY date ORDER BY updated_at DESC NULLS LAST,
                   locked_fil DESC NULLS LAST, pledge_collateral_fil DESC NULLS LAST,
                   circulating_supply_fil DESC NULLS LAST, block_rewards_fil DESC NULLS LAST,
                   raw_power_eib DESC NULLS LAST, quality_adj_power_eib DESC NULLS LAST) AS rn
        FROM network_daily) WHERE rn = 1
), day_tops AS (
    SELECT date, pledge_collateral_fil * (33.0 / 67.0) / 1e6 AS cost_m, locked_fil / 1e6 AS tvl_m,
           locked_fil / NULLIF(pledge_collateral_fil * (33.0 / 67.0), 0) AS roi
    FROM netload WHERE date >= DATE '2020-10-01'
)
SELECT strftime(date_trunc('month', date), '%Y-%m') AS month,
       CAST(printf('%.2f', AVG(cost_m)) AS DOUBLE) AS cost_m,
       CAST(printf('%.2f', AVG(tvl_m)) AS DOUBLE) AS tvl_m,
       CAST(printf('%.2f', AVG(roi)) AS DOUBLE) AS roi,
       CAST(COUNT(*) AS BIGINT) AS days
FROM day_tops GROUP BY 1
