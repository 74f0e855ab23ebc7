-- One row per distinct non-NULL build_period of the landed rows, verbatim, keyed by a hash of the name.
SELECT name, CAST(('0x' || substr(sha256(name), 1, 15)) AS BIGINT) AS build_period_id
FROM (SELECT DISTINCT build_period AS name FROM @land_listing_batches@ l WHERE build_period IS NOT NULL)
