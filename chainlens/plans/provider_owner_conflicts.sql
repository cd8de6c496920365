-- Providers with several records or a record without an owner.
SELECT storage_provider_id, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(DISTINCT owner_id) AS BIGINT) AS owners,
       bool_or(owner_id IS NULL) AS null_owner
FROM providers GROUP BY storage_provider_id
HAVING COUNT(*) > 1 OR bool_or(owner_id IS NULL)
