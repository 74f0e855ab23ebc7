-- One row per distinct non-NULL transaction_type of the landed rows, verbatim, keyed by a hash of the name.
SELECT name, CAST(('0x' || substr(sha256(name), 1, 15)) AS BIGINT) AS transaction_type_id
FROM (SELECT DISTINCT transaction_type AS name FROM @land_listing_batches@ l WHERE transaction_type IS NOT NULL)
