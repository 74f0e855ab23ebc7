-- History of listings seen by 2024-04-01, replayed from results observed before that day.
WITH r AS (SELECT DISTINCT ON (record_id) * FROM listing_batches),
v AS (
  SELECT r.*, f.feed_rank,
         sha256(concat_ws(chr(31),
           coalesce(lower(r.city), '~'), coalesce(lower(r.county), '~'), coalesce(lower(r.property_type), '~'),
           coalesce(lower(CAST(r.area AS VARCHAR)), '~'), coalesce(lower(r.floor), '~'), coalesce(lower(r.rooms), '~'),
           coalesce(lower(r.build_period), '~'), coalesce(lower(r.transaction_type), '~'))) AS raw_id
  FROM r LEFT JOIN (SELECT feed_id, feed_rank FROM feeds) f USING (feed_id)
  WHERE r.city IS NOT NULL AND r.county IS NOT NULL
    AND regexp_replace(r.city, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') <> ''
    AND regexp_replace(r.county, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') <> ''
    AND r.price > 0
    AND coalesce(length(r.url), 0) <= 500 AND coalesce(length(r.image_urls), 0) <= 4000
    AND coalesce(length(r.transaction_type), 0) <= 50 AND coalesce(length(r.property_type), 0) <= 50
    AND coalesce(length(r.platform), 0) <= 50
    AND length(r.county) <= 255 AND length(r.city) <= 255 AND coalesce(length(r.floor), 0) <= 255
    AND coalesce(length(r.build_period), 0) <= 255 AND coalesce(length(r.build_year), 0) <= 255
    AND coalesce(length(r.layout), 0) <= 255 AND coalesce(length(r.rooms), 0) <= 255
),
landed_all AS (
  SELECT raw_id, url, seen_on AS published_on, price FROM v
  QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY seen_on, feed_rank, url NULLS LAST, record_id) = 1
),
landed AS (SELECT * FROM landed_all WHERE published_on <= DATE '2024-04-01'),
daily AS (
  SELECT url, observed_on, price FROM observations WHERE url IS NOT NULL AND observed_on < DATE '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY url, observed_on ORDER BY checked_at DESC, obs_id DESC) = 1
),
seen AS (
  SELECT l.raw_id, d.observed_on AS day, 1 AS kind, d.price AS p
  FROM landed l JOIN daily d ON l.url = d.url AND d.observed_on >= l.published_on
),
cut AS (SELECT raw_id, min(day) AS cut_day FROM seen WHERE p IS NULL GROUP BY raw_id),
laid AS (
  SELECT x.*, c.cut_day
  FROM (SELECT raw_id, published_on AS day, 0 AS kind, price AS p FROM landed UNION ALL SELECT * FROM seen) x
  LEFT JOIN cut c USING (raw_id)
),
kept AS (SELECT * FROM laid WHERE kind = 0 OR (p IS NOT NULL AND p <> 0 AND (cut_day IS NULL OR day < cut_day))),
chg AS (SELECT *, lag(p) OVER (PARTITION BY raw_id ORDER BY day, kind) AS prev FROM kept),
ver AS (
  SELECT *, row_number() OVER w AS version, lead(day) OVER w AS next_from
  FROM chg WHERE kind = 0 OR p <> prev
  WINDOW w AS (PARTITION BY raw_id ORDER BY day, kind)
)
SELECT raw_id, CAST(version AS INTEGER) AS version, p AS price,
       CASE WHEN next_from IS NOT NULL THEN 'modificat' WHEN cut_day IS NOT NULL THEN 'inactiv' ELSE 'activ' END AS status,
       day AS valid_from, coalesce(next_from, cut_day) AS valid_to
FROM ver
