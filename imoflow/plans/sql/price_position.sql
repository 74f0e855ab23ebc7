-- Share of comparable active listings with a lower price per square metre.
WITH p AS (
    SELECT v.*, CAST(v.price AS DOUBLE) / l.area AS per_sqm
    FROM @listing_view@ v JOIN @land_listing_batches@ l USING (raw_id)
    WHERE v.status = 'activ' AND l.area > 0 AND v.property_type IS NOT NULL AND v.transaction_type IS NOT NULL
)
SELECT raw_id, per_sqm, count(*) OVER (PARTITION BY county, locality, property_type, transaction_type) AS n_comparable,
       (rank() OVER (PARTITION BY county, locality, property_type, transaction_type ORDER BY per_sqm) - 1)
       / CAST(count(*) OVER (PARTITION BY county, locality, property_type, transaction_type) AS DOUBLE) AS share_cheaper
FROM p
