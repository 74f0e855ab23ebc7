-- Storia address parts (folded, trimmed, empty parts kept), city second-last or the only part, county last.
WITH p AS (
  SELECT field_id, list_transform(string_split(translate(address, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST'), ','), lambda x: regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')) AS parts
  FROM listing_fields WHERE platform = 'Storia'
)
SELECT field_id, parts, CASE WHEN len(parts) >= 2 THEN parts[-2] ELSE parts[1] END AS city, parts[-1] AS county FROM p
