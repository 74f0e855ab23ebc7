-- Processed flags after normalizing the rows seen before 2024-04-01 and landing the rest.
SELECT raw_id, seen_on < DATE '2024-04-01' AS processed FROM @land_listing_batches@ l
