-- Provider reward sums against the network's daily issuance.
WITH valid AS (
    SELECT * FROM provider_daily
    WHERE date IS NOT NULL AND storage_provider_id IS NOT NULL
      AND regexp_replace(storage_provider_id, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
      AND block_rewards_fil IS NOT NULL AND isfinite(block_rewards_fil) AND block_rewards_fil >= 0
), pdload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY date, storage_provider_id
            ORDER BY loaded_at DESC, block_rewards_fil DESC, blocks_mined DESC NULLS LAST,
                     win_count DESC NULLS LAST, raw_power_pib DESC NULLS LAST,
                     quality_adj_power_pib DESC NULLS LAST, initial_pledge_fil DESC NULLS LAST,
                     sector_faults DESC NULLS LAST) AS rn
        FROM valid) WHERE rn = 1
), netload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY date) AS records,
               ROW_NUMBER() OVER (PARTITION BY date ORDER BY updated_at DESC NULLS LAST,
                   locked_fil DESC NULLS LAST, pledge_collateral_fil DESC NULLS LAST,
                   circulating_supply_fil DESC NULLS LAST, block_rewards_fil DESC NULLS LAST,
                   raw_power_eib DESC NULLS LAST, quality_adj_power_eib DESC NULLS LAST) AS rn
        FROM network_daily) WHERE rn = 1
), prov AS (
    SELECT date, SUM(block_rewards_fil) AS provider_rewards FROM pdload GROUP BY date
)
SELECT coalesce(p.date, n.date) AS date, p.provider_rewards, n.block_rewards_fil AS network_rewards,
       p.provider_rewards - n.block_rewards_fil AS diff,
       p.provider_rewards / NULLIF(n.block_rewards_fil, 0) AS ratio
FROM prov p FULL OUTER JOIN netload n ON p.date = n.date
