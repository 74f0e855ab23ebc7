-- Landing day by day ends with the one-run landing table (earliest day wins a fingerprint).
SELECT raw_id, record_id, price, seen_on, platform, url FROM @land_listing_batches@ l
