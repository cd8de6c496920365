-- One current valid row per provider and day: the latest loaded_at, then the greater reward.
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
)
SELECT * FROM pdload
