-- Watched listings on 2024-06-30 without a result observed in the fortnight up to that day.
WITH l AS (SELECT raw_id, url FROM @land_listing_batches@ x WHERE seen_on <= DATE '2024-06-30' AND url IS NOT NULL),
w AS (SELECT * FROM l WHERE raw_id NOT IN (SELECT raw_id FROM @_history_before_stale_day@ h WHERE status = 'inactiv')),
seen AS (SELECT url, max(observed_on) AS last_observed_on FROM observations WHERE observed_on <= DATE '2024-06-30' GROUP BY url)
SELECT w.raw_id, w.url, seen.last_observed_on
FROM w LEFT JOIN seen USING (url)
WHERE seen.last_observed_on IS NULL OR seen.last_observed_on < DATE '2024-06-16'
