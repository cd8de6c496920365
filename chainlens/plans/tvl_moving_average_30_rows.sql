-- Trailing 30-row means of value locked and pledge over the curated network series.
WITH netload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY date) AS records,
               ROW_NUMBER() OVER (PARTITION BY date ORDER BY updated_at DESC NULLS LAST,
                   locked_fil DESC NULLS LAST, pledge_collateral_fil DESC NULLS LAST,
                   circulating_supply_fil DESC NULLS LAST, block_rewards_fil DESC NULLS LAST,
                   raw_power_eib DESC NULLS LAST, quality_adj_power_eib DESC NULLS LAST) AS rn
        FROM network_daily) WHERE rn = 1
)
SELECT date, AVG(locked_fil) OVER w AS locked_30, AVG(pledge_collateral_fil) OVER w AS pledge_30,
       CAST(COUNT(*) OVER w AS BIGINT) AS rows_in_window
FROM netload WINDOW w AS (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
