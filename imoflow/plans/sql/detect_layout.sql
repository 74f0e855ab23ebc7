-- Layout named in the description, longer names tested first.
SELECT field_id,
       CASE WHEN lower(description) LIKE '%semidecomandat%' THEN 'Semidecomandat'
            WHEN lower(description) LIKE '%nedecomandat%' THEN 'Nedecomandat'
            WHEN lower(description) LIKE '%decomandat%' THEN 'Decomandat'
            WHEN lower(description) LIKE '%circular%' THEN 'Circular' END AS layout
FROM listing_fields
