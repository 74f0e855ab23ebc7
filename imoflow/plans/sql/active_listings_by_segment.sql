-- Active listings on 2024-05-01 and their mean price per canonical county, class and transaction type.
WITH s AS (SELECT * FROM @listing_state_as_of@ x WHERE status = 'activ'),
l AS (SELECT raw_id, array_to_string(list_transform(regexp_extract_all(trim(translate(county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS county, CASE WHEN property_type IS NULL THEN NULL WHEN lower(property_type) LIKE '%apartament%' OR lower(property_type) LIKE '%garsonier%' THEN 'Apartament' WHEN lower(property_type) LIKE '%cas%' OR lower(property_type) LIKE '%vil%' OR lower(property_type) LIKE '%duplex%' THEN 'Casa' WHEN lower(property_type) LIKE '%teren%' THEN 'Teren' WHEN lower(property_type) LIKE '%spații%' OR lower(property_type) LIKE '%spati%' OR lower(property_type) LIKE '%birou%' THEN 'Spatii comerciale' ELSE 'Altele' END AS property_type, transaction_type FROM @land_listing_batches@ y)
SELECT county, property_type, transaction_type, count(*) AS n_active, avg(CAST(price AS DOUBLE)) AS avg_price
FROM s JOIN l USING (raw_id) GROUP BY county, property_type, transaction_type
