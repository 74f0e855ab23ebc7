-- Each landed listing with canonical county and locality, property class and verbatim attributes.
SELECT CAST(('0x' || substr(sha256(raw_id), 1, 15)) AS BIGINT) AS listing_id, raw_id, array_to_string(list_transform(regexp_extract_all(trim(translate(county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS county, array_to_string(list_transform(regexp_extract_all(trim(translate(city, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS locality, CASE WHEN property_type IS NULL THEN NULL WHEN lower(property_type) LIKE '%apartament%' OR lower(property_type) LIKE '%garsonier%' THEN 'Apartament' WHEN lower(property_type) LIKE '%cas%' OR lower(property_type) LIKE '%vil%' OR lower(property_type) LIKE '%duplex%' THEN 'Casa' WHEN lower(property_type) LIKE '%teren%' THEN 'Teren' WHEN lower(property_type) LIKE '%spații%' OR lower(property_type) LIKE '%spati%' OR lower(property_type) LIKE '%birou%' THEN 'Spatii comerciale' ELSE 'Altele' END AS property_type,
       transaction_type, build_period, layout, area, CASE WHEN lower(floor) = 'parter' THEN '0' ELSE floor END AS floor,
       build_year, price, seen_on AS published_on
FROM @land_listing_batches@ l
