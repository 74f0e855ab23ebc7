-- Surrogate keys of counties, localities and listings from their natural keys.
WITH l AS (SELECT raw_id, array_to_string(list_transform(regexp_extract_all(trim(translate(county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS county, array_to_string(list_transform(regexp_extract_all(trim(translate(city, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS city FROM @land_listing_batches@ x),
k AS (
  SELECT DISTINCT 'county' AS entity, county AS natural_key FROM l WHERE county IS NOT NULL
  UNION SELECT DISTINCT 'locality', county || chr(31) || city FROM l WHERE county IS NOT NULL AND city IS NOT NULL
  UNION SELECT DISTINCT 'listing', raw_id FROM l
)
SELECT entity, natural_key, CAST(('0x' || substr(sha256(natural_key), 1, 15)) AS BIGINT) AS id FROM k
