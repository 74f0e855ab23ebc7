-- Fact price after 2024-04-01: the result read that day when non-zero, else the price before; landed price kept.
WITH last AS (SELECT raw_id, price FROM @_history_before_check_day@ h QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY version DESC) = 1)
SELECT l.raw_id,
       CASE WHEN a.observed_price IS NOT NULL AND a.observed_price <> 0 THEN a.observed_price ELSE coalesce(last.price, l.price) END AS price,
       l.price AS landed_price
FROM (SELECT raw_id, url, price, seen_on FROM @land_listing_batches@ l WHERE seen_on <= DATE '2024-04-01') l LEFT JOIN last USING (raw_id) LEFT JOIN @_attached_check_day@ a USING (raw_id)
