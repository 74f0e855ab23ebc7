-- Freshly seeded listings (seen by 2024-04-01) after applying that day's results.
WITH l AS (SELECT raw_id, url, price, seen_on FROM @land_listing_batches@ x WHERE seen_on <= DATE '2024-04-01'),
j AS (SELECT l.*, r.observed_price, r.url IS NOT NULL AS observed FROM l LEFT JOIN @_day_results_check_day@ r USING (url))
SELECT raw_id, 1 AS version, price,
       CASE WHEN observed AND observed_price IS NULL THEN 'inactiv'
            WHEN observed AND observed_price <> 0 AND observed_price <> price THEN 'modificat' ELSE 'activ' END AS status,
       seen_on AS valid_from,
       CASE WHEN observed AND (observed_price IS NULL OR (observed_price <> 0 AND observed_price <> price)) THEN DATE '2024-04-01' END AS valid_to
FROM j
UNION ALL
SELECT raw_id, 2, observed_price, 'activ', DATE '2024-04-01', CAST(NULL AS DATE)
FROM j WHERE observed AND observed_price IS NOT NULL AND observed_price <> 0 AND observed_price <> price
