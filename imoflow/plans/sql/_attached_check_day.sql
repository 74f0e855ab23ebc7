-- Watched listings with their url's result of 2024-04-01 (latest check) and their price before that day.
WITH res AS (
  SELECT url, price AS observed_price FROM observations WHERE url IS NOT NULL AND observed_on = DATE '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY checked_at DESC, obs_id DESC) = 1
),
last AS (SELECT raw_id, price FROM @_history_before_check_day@ h QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY version DESC) = 1)
SELECT w.raw_id, w.url, res.observed_price, coalesce(last.price, l.price) AS fact_price
FROM @_watch_check_day@ w JOIN res USING (url)
LEFT JOIN last USING (raw_id)
LEFT JOIN (SELECT raw_id, url, price, seen_on FROM @land_listing_batches@ l WHERE seen_on <= DATE '2024-04-01') l USING (raw_id)
