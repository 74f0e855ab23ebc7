-- Cleaned county and city of imobiliare.ro (breadcrumbs) and Storia (address) rows, Bucharest cities rewritten in
-- each portal's style; rows without a county are left out.
WITH src AS (
  SELECT field_id, 'imobiliare.ro' AS platform, city AS raw_city, county AS raw_county, CAST(NULL AS VARCHAR[]) AS parts
  FROM @breadcrumb_location@ b
  UNION ALL
  SELECT field_id, 'Storia', city, county, parts FROM @split_address@ s
),
c AS (
  SELECT field_id, platform, parts, regexp_replace(regexp_replace(translate(raw_city, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST'), '[\s\x{000B}\x{0085}\p{Z}]+', ' ', 'g'), '^([\s\x{000B}\x{0085}\p{Z}]|,)+|([\s\x{000B}\x{0085}\p{Z}]|,)+$', '', 'g') AS city,
         regexp_replace(regexp_replace(regexp_replace(translate(raw_county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST'), '[\s\x{000B}\x{0085}\p{Z}]+', ' ', 'g'), '^([\s\x{000B}\x{0085}\p{Z}]|,)+|([\s\x{000B}\x{0085}\p{Z}]|,)+$', '', 'g'), '(?i)^judetul ', '') AS county
  FROM src
),
ok AS (
  SELECT field_id, platform, parts,
         CASE WHEN coalesce(city, '') = '' OR coalesce(county, '') = '' THEN NULL ELSE city END AS city,
         CASE WHEN coalesce(city, '') = '' OR coalesce(county, '') = '' THEN NULL ELSE county END AS county
  FROM c
)
SELECT field_id, county,
       CASE WHEN county <> 'Bucuresti' THEN city
            WHEN platform = 'imobiliare.ro' THEN CASE WHEN contains(city, 'Bucuresti') THEN city ELSE 'Bucuresti, ' || city END
            ELSE coalesce('Bucuresti, ' || list_filter(coalesce(parts, []), lambda p: contains(p, 'Sector'))[1], 'Bucuresti') END AS city
FROM ok WHERE county IS NOT NULL
