-- Landed rows first seen on or after 2024-04-01 (rows seen before were normalized earlier).
SELECT raw_id, seen_on, price FROM @land_listing_batches@ l WHERE seen_on >= DATE '2024-04-01'
