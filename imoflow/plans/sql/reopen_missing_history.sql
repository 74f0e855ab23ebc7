-- Listings published on an even day (no history row) observed live on 2024-04-01 at 0 or their own price:
-- an activ row opens at the fact price on that day.
WITH l AS (SELECT raw_id, url, price, seen_on FROM @land_listing_batches@ x WHERE seen_on <= DATE '2024-04-01')
SELECT l.raw_id, 1 AS version, l.price, 'activ' AS status, DATE '2024-04-01' AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM l JOIN @_day_results_check_day@ r USING (url)
WHERE day(l.seen_on) % 2 = 0 AND (r.observed_price = 0 OR r.observed_price = l.price)
