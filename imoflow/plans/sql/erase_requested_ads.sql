-- Rows of each requested ad per raw table, by whether they arrived before or after the first request.
WITH ads AS (
  SELECT regexp_extract(url, '^[^?#]*') AS url, min(requested_at) AS requested_at
  FROM removals WHERE kind = 'listing' AND url IS NOT NULL GROUP BY 1),
stored AS (
  SELECT 'listing_batches' AS table_name, record_id AS id, url, landed_at AS arrived_at FROM listing_batches
  UNION ALL SELECT 'repost_batches', repost_id, url, landed_at FROM repost_batches
  UNION ALL SELECT 'page_snapshots', snapshot_id, url, fetched_at FROM page_snapshots WHERE kind <> 'index'
  UNION ALL SELECT 'page_snapshots', snapshot_id, final_url, fetched_at FROM page_snapshots WHERE kind <> 'index'
  UNION ALL SELECT 'listing_fields', field_id, url, CAST(scraped_on AS TIMESTAMP) FROM listing_fields
  UNION ALL SELECT 'observations', obs_id, url, checked_at FROM observations),
names AS (SELECT DISTINCT table_name FROM stored)
SELECT a.url, n.table_name, CAST(a.requested_at AS DATE) AS requested_on,
       count(DISTINCT CASE WHEN s.arrived_at <= a.requested_at THEN s.id END) AS n_erased,
       count(DISTINCT CASE WHEN s.arrived_at > a.requested_at THEN s.id END) AS n_refused
FROM ads a CROSS JOIN names n LEFT JOIN stored s ON s.table_name = n.table_name AND regexp_extract(s.url, '^[^?#]*') = a.url
GROUP BY ALL
