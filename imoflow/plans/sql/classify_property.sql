-- Five property classes by the first substring rule that matches the lower-cased type.
SELECT record_id,
       CASE WHEN property_type IS NULL THEN NULL
            WHEN lower(property_type) LIKE '%apartament%' OR lower(property_type) LIKE '%garsonier%' THEN 'Apartament'
            WHEN lower(property_type) LIKE '%cas%' OR lower(property_type) LIKE '%vil%' OR lower(property_type) LIKE '%duplex%' THEN 'Casa'
            WHEN lower(property_type) LIKE '%teren%' THEN 'Teren'
            WHEN lower(property_type) LIKE '%spații%' OR lower(property_type) LIKE '%spati%' OR lower(property_type) LIKE '%birou%' THEN 'Spatii comerciale'
            ELSE 'Altele' END AS property_class
FROM (SELECT DISTINCT ON (record_id) * FROM listing_batches)
