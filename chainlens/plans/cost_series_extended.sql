-- Cleaned sheet rows plus later network Thursdays, cost scaled by TVL change since the anchor.
WITH scan AS (
    SELECT regexp_replace(coalesce(state_time, ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS state_time,
           regexp_replace(coalesce(attack_cost_fil, ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cost_raw,
           regexp_replace(coalesce(total_locked_mfil, ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tvl_raw,
           regexp_replace(coalesce(attack_roi, ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS roi_raw
    FROM cost_sheet
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(replace(cost_raw, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(replace(cost_raw, ',', '') AS DOUBLE) END AS cost,
           CASE WHEN regexp_full_match(replace(tvl_raw, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(replace(tvl_raw, ',', '') AS DOUBLE) END AS tvl,
           CASE WHEN roi_raw IN ('', '#DIV/0!') THEN NULL
                WHEN regexp_full_match(replace(roi_raw, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(replace(roi_raw, ',', '') AS DOUBLE) END AS roi,
           CASE WHEN regexp_full_match(state_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(state_time AS DATE) END AS day
    FROM scan
), checked AS (
    SELECT *,
           CASE WHEN state_time = '' THEN 'blank_date'
                WHEN cost_raw = '' THEN 'blank_cost'
                WHEN cost_raw = '#DIV/0!' THEN 'error_cost'
                WHEN cost IS NULL OR NOT isfinite(cost) THEN 'bad_cost'
                WHEN tvl IS NULL OR NOT isfinite(tvl) THEN 'bad_tvl'
                WHEN roi_raw NOT IN ('', '#DIV/0!') AND (roi IS NULL OR NOT isfinite(roi)) THEN 'bad_roi'
                WHEN day IS NULL THEN 'bad_date'
                WHEN isodow(day) <> 4 THEN 'not_thursday'
           END AS reason
    FROM parsed
), clean AS (
    SELECT day AS date,
           CAST(printf('%.2f', cost / 1e6) AS DOUBLE) AS cost_m,
           CAST(printf('%.2f', abs(tvl)) AS DOUBLE) AS tvl_m,
           CAST(printf('%.2f', roi) AS DOUBLE) AS roi,
           'csv' AS method
    FROM checked WHERE reason IS NULL
), ext AS (
    SELECT n.date, n.tvl_m,
           CASE WHEN n.tvl_m IS NULL THEN NULL
                WHEN a.t0 = 0 THEN a.c0
                ELSE CAST(printf('%.2f', a.c0 * (n.tvl_m / a.t0)) AS DOUBLE) END AS cost_m
    FROM (SELECT date, CAST(printf('%.2f', locked_fil / 1e6) AS DOUBLE) AS tvl_m
          FROM network_daily WHERE isodow(date) = 4) n,
         (SELECT date AS d0, cost_m AS c0, tvl_m AS t0 FROM clean
          ORDER BY date DESC, cost_m DESC, tvl_m DESC LIMIT 1) a
    WHERE n.date > a.d0
), security AS (
    SELECT date, cost_m, tvl_m, roi, method FROM clean
    UNION ALL
    SELECT date, cost_m, tvl_m,
           CASE WHEN cost_m > 0 THEN CAST(printf('%.2f', tvl_m / cost_m) AS DOUBLE) END AS roi,
           'csv' AS method
    FROM ext
)
SELECT * FROM security
