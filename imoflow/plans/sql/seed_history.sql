-- The opening activ row of every landed listing.
SELECT raw_id, 1 AS version, 'activ' AS status, price, seen_on AS valid_from, CAST(NULL AS DATE) AS valid_to
FROM @land_listing_batches@ l
