-- One row per distinct non-NULL layout of the landed rows, verbatim, keyed by a hash of the name.
SELECT name, CAST(('0x' || substr(sha256(name), 1, 15)) AS BIGINT) AS layout_id
FROM (SELECT DISTINCT layout AS name FROM @land_listing_batches@ l WHERE layout IS NOT NULL)
