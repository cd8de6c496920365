-- Percent of circulating supply locked, and pledge as a percent of locked value.
WITH netload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY date) AS records,
               ROW_NUMBER() OVER (PARTITION BY date ORDER BY updated_at DESC NULLS LAST,
                   locked_fil DESC NULLS LAST, pledge_collateral_fil DESC NULLS LAST,
                   circulating_supply_fil DESC NULLS LAST, block_rewards_fil DESC NULLS LAST,
                   raw_power_eib DESC NULLS LAST, quality_adj_power_eib DESC NULLS LAST) AS rn
        FROM network_daily) WHERE rn = 1
)
SELECT date, 100.0 * locked_fil / NULLIF(circulating_supply_fil, 0) AS locked_pct,
       100.0 * pledge_collateral_fil / NULLIF(locked_fil, 0) AS pledge_pct
FROM netload
