-- Median current price per square metre by canonical county, locality and transaction type.
WITH v AS (SELECT x.*, l.area FROM @listing_view@ x JOIN @land_listing_batches@ l USING (raw_id))
SELECT county, locality, transaction_type, count(*) AS n, median(CAST(price AS DOUBLE) / area) AS median_per_sqm
FROM v WHERE area > 0 AND transaction_type IS NOT NULL GROUP BY county, locality, transaction_type
