-- Calendar days missing from the network series, with the start and length of their run.
WITH span AS (
    SELECT CAST(d AS DATE) AS date
    FROM (SELECT MIN(date) AS lo, MAX(date) AS hi FROM network_daily) b,
         generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
), missing AS (
    SELECT date FROM span WHERE date NOT IN (SELECT date FROM network_daily)
), runs AS (
    SELECT date, date - CAST(ROW_NUMBER() OVER (ORDER BY date) AS INTEGER) AS grp FROM missing
)
SELECT date, MIN(date) OVER (PARTITION BY grp) AS gap_start,
       CAST(COUNT(*) OVER (PARTITION BY grp) AS BIGINT) AS gap_days
FROM runs
