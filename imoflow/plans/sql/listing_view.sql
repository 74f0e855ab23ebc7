-- Each listing with canonical names, landed url/platform/rooms, latest history state and ordered images.
WITH l AS (SELECT * FROM @land_listing_batches@ x),
h AS (SELECT raw_id, count(*) AS n_versions, arg_max(price, version) AS price, arg_max(status, version) AS status
      FROM @replay_history@ y GROUP BY raw_id),
i AS (SELECT raw_id, list(url ORDER BY position) AS images FROM @explode_images@ z GROUP BY raw_id)
SELECT l.raw_id, array_to_string(list_transform(regexp_extract_all(trim(translate(l.county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS county, array_to_string(list_transform(regexp_extract_all(trim(translate(l.city, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS locality,
       CASE WHEN l.property_type IS NULL THEN NULL WHEN lower(l.property_type) LIKE '%apartament%' OR lower(l.property_type) LIKE '%garsonier%' THEN 'Apartament' WHEN lower(l.property_type) LIKE '%cas%' OR lower(l.property_type) LIKE '%vil%' OR lower(l.property_type) LIKE '%duplex%' THEN 'Casa' WHEN lower(l.property_type) LIKE '%teren%' THEN 'Teren' WHEN lower(l.property_type) LIKE '%spații%' OR lower(l.property_type) LIKE '%spati%' OR lower(l.property_type) LIKE '%birou%' THEN 'Spatii comerciale' ELSE 'Altele' END AS property_type,
       l.transaction_type, l.build_period, l.layout, coalesce(h.price, l.price) AS price, l.url, l.platform, l.rooms,
       h.status, CAST(coalesce(h.n_versions, 0) AS INTEGER) AS n_versions, coalesce(i.images, []) AS images
FROM l LEFT JOIN h USING (raw_id) LEFT JOIN i USING (raw_id)
