-- Providers grouped into entities linked through shared owner or worker accounts.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT storage_provider_id AS node FROM providers
), links AS (
    SELECT DISTINCT a.storage_provider_id AS a, b.storage_provider_id AS b
    FROM providers a JOIN providers b
      ON (a.owner_id = b.owner_id) OR (a.worker_id = b.worker_id)
), reach(src, dst) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.src, l.b FROM reach r JOIN links l ON r.dst = l.a
), entity AS (
    SELECT src AS storage_provider_id, MIN(dst) AS entity_id FROM reach GROUP BY src
), stats AS (
    SELECT e.entity_id, COUNT(DISTINCT e.storage_provider_id) AS entity_size,
           COUNT(DISTINCT p.owner_id) AS owners
    FROM entity e JOIN providers p ON p.storage_provider_id = e.storage_provider_id
    GROUP BY e.entity_id
)
SELECT e.storage_provider_id, e.entity_id, CAST(s.entity_size AS BIGINT) AS entity_size,
       CAST(s.owners AS BIGINT) AS owners
FROM entity e JOIN stats s ON e.entity_id = s.entity_id
