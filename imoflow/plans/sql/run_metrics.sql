-- Counts per feed and per step of a full run.
WITH r AS (SELECT DISTINCT ON (record_id) * FROM listing_batches),
v AS (SELECT record_id FROM @validate_listings@ x WHERE valid),
i AS (SELECT count(*) AS n FROM @land_listing_batches@ l),
h AS (SELECT * FROM @replay_history@ y)
SELECT 'batch' AS stage, 'rows' AS metric, count(*) AS n FROM listing_batches
UNION ALL SELECT 'batch', 'feed_' || CAST(f.feed_id AS VARCHAR), count(b.record_id) FROM feeds f LEFT JOIN listing_batches b USING (feed_id) GROUP BY f.feed_id
UNION ALL SELECT 'validate', 'valid', (SELECT count(*) FROM v)
UNION ALL SELECT 'validate', 'invalid', (SELECT count(*) FROM r) - (SELECT count(*) FROM v)
UNION ALL SELECT 'land', 'inserted', (SELECT n FROM i)
UNION ALL SELECT 'land', 'duplicate', (SELECT count(*) FROM v) - (SELECT n FROM i)
UNION ALL SELECT 'normalize', 'listings', (SELECT n FROM i)
UNION ALL SELECT 'refresh', 'changed', (SELECT count(*) FROM h WHERE status = 'modificat')
UNION ALL SELECT 'refresh', 'deactivated', (SELECT count(*) FROM h WHERE status = 'inactiv')
