-- One current row per network day (greatest updated_at, then locked value) and its record count.
WITH netload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY date) AS records,
               ROW_NUMBER() OVER (PARTITION BY date ORDER BY updated_at DESC NULLS LAST,
                   locked_fil DESC NULLS LAST, pledge_collateral_fil DESC NULLS LAST,
                   circulating_supply_fil DESC NULLS LAST, block_rewards_fil DESC NULLS LAST,
                   raw_power_eib DESC NULLS LAST, quality_adj_power_eib DESC NULLS LAST) AS rn
        FROM network_daily) WHERE rn = 1
)
SELECT date, locked_fil, pledge_collateral_fil, circulating_supply_fil, block_rewards_fil,
       raw_power_eib, quality_adj_power_eib, updated_at, CAST(records AS BIGINT) AS records
FROM netload
