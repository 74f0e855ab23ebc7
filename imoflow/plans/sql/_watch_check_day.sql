-- Listings seen by 2024-04-01 with a url and no inactiv history row before that day.
SELECT l.raw_id, l.url
FROM (SELECT raw_id, url, price, seen_on FROM @land_listing_batches@ l WHERE seen_on <= DATE '2024-04-01') l
WHERE l.url IS NOT NULL AND l.raw_id NOT IN (SELECT raw_id FROM @_history_before_check_day@ h WHERE status = 'inactiv')
