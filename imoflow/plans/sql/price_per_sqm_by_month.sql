-- Median current price per square metre by canonical county, publication month and transaction type.
WITH v AS (SELECT x.*, l.area, strftime(l.seen_on, '%Y-%m') AS month FROM @listing_view@ x JOIN @land_listing_batches@ l USING (raw_id))
SELECT county, month, transaction_type, count(*) AS n, median(CAST(price AS DOUBLE) / area) AS median_per_sqm
FROM v WHERE area > 0 AND transaction_type IS NOT NULL GROUP BY county, month, transaction_type
