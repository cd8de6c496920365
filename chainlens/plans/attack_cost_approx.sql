-- Thursday approximate 33% attack cost, value locked and their ratio from network totals.
WITH approx AS (
    SELECT date,
           CAST(printf('%.2f', pledge_collateral_fil * (33.0 / 67.0) / 1e6) AS DOUBLE) AS cost_m,
           CAST(printf('%.2f', locked_fil / 1e6) AS DOUBLE) AS tvl_m,
           CAST(printf('%.2f', locked_fil / NULLIF(pledge_collateral_fil * (33.0 / 67.0), 0)) AS DOUBLE) AS roi,
           'approx' AS method
    FROM network_daily
    WHERE isodow(date) = 4 AND date >= DATE '2020-10-01'
)
SELECT * FROM approx
