-- One row per canonical (county, locality) pair of the landed rows.
SELECT county, name, CAST(('0x' || substr(sha256(county), 1, 15)) AS BIGINT) AS county_id, CAST(('0x' || substr(sha256(county || chr(31) || name), 1, 15)) AS BIGINT) AS locality_id
FROM (SELECT DISTINCT array_to_string(list_transform(regexp_extract_all(trim(translate(county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS county, array_to_string(list_transform(regexp_extract_all(trim(translate(city, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS name FROM @land_listing_batches@ l)
WHERE county IS NOT NULL AND name IS NOT NULL
