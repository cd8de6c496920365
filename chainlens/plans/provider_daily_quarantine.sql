-- Provider-day rows failing validation, each with the first rule it breaks.
SELECT date, storage_provider_id, block_rewards_fil, loaded_at, reason FROM (
    SELECT *, CASE
        WHEN date IS NULL THEN 'missing_date'
        WHEN storage_provider_id IS NULL OR regexp_replace(storage_provider_id, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '' THEN 'missing_provider'
        WHEN block_rewards_fil IS NULL THEN 'missing_reward'
        WHEN NOT isfinite(block_rewards_fil) THEN 'non_finite_reward'
        WHEN block_rewards_fil < 0 THEN 'negative_reward'
    END AS reason FROM provider_daily)
WHERE reason IS NOT NULL
