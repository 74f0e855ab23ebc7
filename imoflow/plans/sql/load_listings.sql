-- The listing fact: keys hashed from natural keys, ground floor as '0', publication day = first seen day.
SELECT raw_id, CAST(('0x' || substr(sha256(raw_id), 1, 15)) AS BIGINT) AS listing_id,
       CAST(('0x' || substr(sha256(array_to_string(list_transform(regexp_extract_all(trim(translate(county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') || chr(31) || array_to_string(list_transform(regexp_extract_all(trim(translate(city, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '')), 1, 15)) AS BIGINT) AS locality_id,
       CAST(('0x' || substr(sha256(CASE WHEN property_type IS NULL THEN NULL WHEN lower(property_type) LIKE '%apartament%' OR lower(property_type) LIKE '%garsonier%' THEN 'Apartament' WHEN lower(property_type) LIKE '%cas%' OR lower(property_type) LIKE '%vil%' OR lower(property_type) LIKE '%duplex%' THEN 'Casa' WHEN lower(property_type) LIKE '%teren%' THEN 'Teren' WHEN lower(property_type) LIKE '%spații%' OR lower(property_type) LIKE '%spati%' OR lower(property_type) LIKE '%birou%' THEN 'Spatii comerciale' ELSE 'Altele' END), 1, 15)) AS BIGINT) AS property_type_id, CAST(('0x' || substr(sha256(transaction_type), 1, 15)) AS BIGINT) AS transaction_type_id,
       CAST(('0x' || substr(sha256(build_period), 1, 15)) AS BIGINT) AS build_period_id, CAST(('0x' || substr(sha256(layout), 1, 15)) AS BIGINT) AS layout_id,
       area, CASE WHEN lower(floor) = 'parter' THEN '0' ELSE floor END AS floor, build_year, layout, price, seen_on AS published_on
FROM @land_listing_batches@ l
