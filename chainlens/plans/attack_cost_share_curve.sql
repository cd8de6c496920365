-- Thursday approximate attack cost and ratio for attacker shares of 20, 33, 50 and 67 percent.
SELECT n.date, CAST(s.share AS INTEGER) AS share,
       CAST(printf('%.2f', n.pledge_collateral_fil * (s.share / (100.0 - s.share)) / 1e6) AS DOUBLE) AS cost_m,
       CAST(printf('%.2f', n.locked_fil / 1e6) AS DOUBLE) AS tvl_m,
       CAST(printf('%.2f', n.locked_fil / NULLIF(n.pledge_collateral_fil * (s.share / (100.0 - s.share)), 0)) AS DOUBLE) AS roi
FROM network_daily n, (VALUES (20), (33), (50), (67)) s(share)
WHERE isodow(n.date) = 4 AND n.date >= DATE '2020-10-01'
