-- Valid rows (location, price, length limits) keyed by fingerprint, each record once.
WITH r AS (SELECT DISTINCT ON (record_id) * FROM listing_batches),
v AS (
  SELECT r.*, f.feed_rank,
         sha256(concat_ws(chr(31),
           coalesce(lower(city), '~'), coalesce(lower(county), '~'), coalesce(lower(property_type), '~'),
           coalesce(lower(CAST(area AS VARCHAR)), '~'), coalesce(lower(floor), '~'), coalesce(lower(rooms), '~'),
           coalesce(lower(build_period), '~'), coalesce(lower(transaction_type), '~'))) AS raw_id
  FROM r LEFT JOIN (SELECT feed_id, feed_rank FROM feeds) f USING (feed_id)
  WHERE r.city IS NOT NULL AND r.county IS NOT NULL
    AND regexp_replace(city, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') <> ''
    AND regexp_replace(county, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') <> ''
    AND price > 0
    AND coalesce(length(url), 0) <= 500 AND coalesce(length(image_urls), 0) <= 4000
    AND coalesce(length(transaction_type), 0) <= 50 AND coalesce(length(property_type), 0) <= 50
    AND coalesce(length(platform), 0) <= 50
    AND length(county) <= 255 AND length(city) <= 255 AND coalesce(length(floor), 0) <= 255
    AND coalesce(length(build_period), 0) <= 255 AND coalesce(length(build_year), 0) <= 255
    AND coalesce(length(layout), 0) <= 255 AND coalesce(length(rooms), 0) <= 255
)
SELECT * FROM v
