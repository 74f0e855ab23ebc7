-- Fingerprints of valid records seen on two or more portals.
WITH r AS (SELECT DISTINCT ON (record_id) * FROM listing_batches),
v AS (
  SELECT *, sha256(concat_ws(chr(31),
           coalesce(lower(city), '~'), coalesce(lower(county), '~'), coalesce(lower(property_type), '~'),
           coalesce(lower(CAST(area AS VARCHAR)), '~'), coalesce(lower(floor), '~'), coalesce(lower(rooms), '~'),
           coalesce(lower(build_period), '~'), coalesce(lower(transaction_type), '~'))) AS raw_id
  FROM r
  WHERE city IS NOT NULL AND county IS NOT NULL
    AND regexp_replace(city, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') <> ''
    AND regexp_replace(county, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') <> ''
    AND price > 0
)
SELECT raw_id, list_sort(list(DISTINCT platform)) AS platforms, count(DISTINCT record_id) AS n_rows, min(seen_on) AS first_seen
FROM v GROUP BY raw_id HAVING count(DISTINCT platform) >= 2
