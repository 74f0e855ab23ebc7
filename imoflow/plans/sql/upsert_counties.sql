-- One row per canonical county of the landed rows, keyed by a hash of its name.
SELECT name, CAST(('0x' || substr(sha256(name), 1, 15)) AS BIGINT) AS county_id
FROM (SELECT DISTINCT array_to_string(list_transform(regexp_extract_all(trim(translate(county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS name FROM @land_listing_batches@ l) WHERE name IS NOT NULL
