-- One ownership record per provider: newest updated_at, then a set owner, then the smallest.
SELECT storage_provider_id, owner_id, worker_id, updated_at, CAST(records AS BIGINT) AS records
FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY storage_provider_id) AS records,
           ROW_NUMBER() OVER (PARTITION BY storage_provider_id
               ORDER BY updated_at DESC NULLS LAST, owner_id IS NULL, owner_id,
                        worker_id NULLS FIRST, peer_id NULLS FIRST, sector_size_gib NULLS FIRST,
                        continent NULLS FIRST, country_code NULLS FIRST) AS rn
    FROM providers)
WHERE rn = 1
