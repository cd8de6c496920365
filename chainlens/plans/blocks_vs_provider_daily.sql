-- Block-feed rollup against the curated daily reports, per day and provider.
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
), bload AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, COUNT(*) OVER (PARTITION BY block_cid) AS deliveries,
               ROW_NUMBER() OVER (PARTITION BY block_cid ORDER BY received_at) AS rn
        FROM won_blocks) WHERE rn = 1
), feed AS (
    SELECT CAST(timezone('UTC', block_time) AS DATE) AS date, storage_provider_id,
           SUM(win_count) AS wins, SUM(reward_fil) AS rewards
    FROM bload GROUP BY 1, 2
)
SELECT coalesce(f.date, r.date) AS date, coalesce(f.storage_provider_id, r.storage_provider_id) AS storage_provider_id,
       CAST(f.wins AS BIGINT) AS feed_wins, r.win_count AS report_wins,
       f.rewards AS feed_rewards, r.block_rewards_fil AS report_rewards,
       CASE WHEN r.date IS NULL THEN 'feed_only'
            WHEN f.date IS NULL THEN 'report_only'
            WHEN f.wins IS NOT DISTINCT FROM r.win_count
                 AND ((f.rewards IS NULL AND r.block_rewards_fil IS NULL)
                      OR abs(f.rewards - r.block_rewards_fil)
                         <= 1e-6 * greatest(abs(f.rewards), abs(r.block_rewards_fil)))
            THEN 'match' ELSE 'mismatch' END AS status
FROM feed f FULL OUTER JOIN pdload r
  ON f.date = r.date AND f.storage_provider_id = r.storage_provider_id
