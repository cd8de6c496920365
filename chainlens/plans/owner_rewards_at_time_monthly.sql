-- rewards of each month by the owner on the day and by the owner now
WITH reports AS (
  SELECT date, storage_provider_id, arg_max(block_rewards_fil, (loaded_at, block_rewards_fil)) AS rewards
  FROM provider_daily
  WHERE trim(storage_provider_id) <> '' AND isfinite(block_rewards_fil) AND block_rewards_fil >= 0
  GROUP BY ALL
), owned AS (
  SELECT strftime(date, '%Y-%m') AS month, rewards,
    (SELECT p.owner_id FROM providers p WHERE p.storage_provider_id = r.storage_provider_id
     ORDER BY coalesce(p.updated_at < r.date + 1, true) DESC,
              CASE WHEN p.updated_at < r.date + 1 THEN epoch_us(p.updated_at) END DESC NULLS LAST,
              p.updated_at NULLS FIRST, p.owner_id NULLS LAST LIMIT 1) AS owner_then,
    (SELECT p.owner_id FROM providers p WHERE p.storage_provider_id = r.storage_provider_id
     ORDER BY p.updated_at DESC NULLS LAST, p.owner_id NULLS LAST LIMIT 1) AS owner_now
  FROM reports r WHERE storage_provider_id IN (SELECT storage_provider_id FROM providers)
)
SELECT month, owner_id, sum(rewards_then) AS rewards_then, sum(rewards_now) AS rewards_now
FROM (SELECT month, owner_then AS owner_id, rewards AS rewards_then, 0.0 AS rewards_now FROM owned
      UNION ALL SELECT month, owner_now, 0.0, rewards FROM owned)
GROUP BY month, owner_id
