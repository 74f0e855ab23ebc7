-- OLX city and county: folded, white-space runs collapsed, edge white space and commas removed, a leading
-- 'Judetul ' dropped from the county; both NULL when either ends up empty.
WITH c AS (
  SELECT field_id,
         regexp_replace(regexp_replace(translate(city_text, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST'), '[\s\x{000B}\x{0085}\p{Z}]+', ' ', 'g'), '^([\s\x{000B}\x{0085}\p{Z}]|,)+|([\s\x{000B}\x{0085}\p{Z}]|,)+$', '', 'g') AS city,
         regexp_replace(regexp_replace(regexp_replace(translate(county_text, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST'), '[\s\x{000B}\x{0085}\p{Z}]+', ' ', 'g'), '^([\s\x{000B}\x{0085}\p{Z}]|,)+|([\s\x{000B}\x{0085}\p{Z}]|,)+$', '', 'g'), '(?i)^judetul ', '') AS county
  FROM listing_fields WHERE platform = 'OLX'
)
SELECT field_id,
       CASE WHEN coalesce(city, '') = '' OR coalesce(county, '') = '' THEN NULL ELSE city END AS city,
       CASE WHEN coalesce(city, '') = '' OR coalesce(county, '') = '' THEN NULL ELSE county END AS county
FROM c
