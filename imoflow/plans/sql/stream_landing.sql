-- The first record of a fingerprint to arrive lands; among those that arrive together, the one that a batch would land.
SELECT raw_id, record_id, seen_on, price, platform
FROM @_valid_records@ v
QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY landed_at, seen_on, feed_rank, url NULLS LAST, record_id) = 1
