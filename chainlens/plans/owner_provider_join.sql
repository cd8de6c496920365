-- Reward rows with the owner of every matching provider record.
SELECT d.date, d.storage_provider_id, s.owner_id, d.block_rewards_fil
FROM provider_daily d
JOIN providers s ON d.storage_provider_id = s.storage_provider_id
