-- Key audit of the store built from all landed rows: NULL or shared keys (pk, unique names) and
-- non-NULL references without a parent row (fk), per table and constraint.
WITH raw AS (SELECT * FROM @land_listing_batches@ a),
counties AS (SELECT * FROM @upsert_counties@ b),
localities AS (SELECT * FROM @upsert_localities@ c),
ptypes AS (SELECT * FROM @upsert_property_types@ d),
ttypes AS (SELECT * FROM @upsert_transaction_types@ e),
periods AS (SELECT * FROM @upsert_build_periods@ f),
layouts AS (SELECT * FROM @upsert_layouts@ g),
listings AS (SELECT * FROM @load_listings@ h),
history AS (SELECT s.*, l.listing_id FROM @seed_history@ s JOIN listings l USING (raw_id)),
images AS (SELECT i.*, l.listing_id FROM @explode_images@ i JOIN listings l USING (raw_id))
SELECT 'raw_listings' AS table_name, 'pk' AS constraint_name, count(*) - count(DISTINCT raw_id) + count(*) FILTER (WHERE raw_id IS NULL) AS n_bad FROM raw
UNION ALL SELECT 'counties', 'pk', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM counties GROUP BY county_id HAVING count(*) > 1 OR county_id IS NULL))
UNION ALL SELECT 'localities', 'pk', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM localities GROUP BY locality_id HAVING count(*) > 1 OR locality_id IS NULL))
UNION ALL SELECT 'property_types', 'pk', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM ptypes GROUP BY property_type_id HAVING count(*) > 1 OR property_type_id IS NULL))
UNION ALL SELECT 'transaction_types', 'pk', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM ttypes GROUP BY transaction_type_id HAVING count(*) > 1 OR transaction_type_id IS NULL))
UNION ALL SELECT 'build_periods', 'pk', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM periods GROUP BY build_period_id HAVING count(*) > 1 OR build_period_id IS NULL))
UNION ALL SELECT 'layouts', 'pk', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM layouts GROUP BY layout_id HAVING count(*) > 1 OR layout_id IS NULL))
UNION ALL SELECT 'listings', 'pk', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM listings GROUP BY listing_id HAVING count(*) > 1 OR listing_id IS NULL))
UNION ALL SELECT 'listing_history', 'pk', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM history GROUP BY listing_id, version HAVING count(*) > 1 OR listing_id IS NULL OR version IS NULL))
UNION ALL SELECT 'listing_images', 'pk', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM images GROUP BY listing_id, position HAVING count(*) > 1 OR listing_id IS NULL OR position IS NULL))
UNION ALL SELECT 'counties', 'unique_name', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM counties GROUP BY name HAVING count(*) > 1 OR name IS NULL))
UNION ALL SELECT 'property_types', 'unique_name', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM ptypes GROUP BY name HAVING count(*) > 1 OR name IS NULL))
UNION ALL SELECT 'transaction_types', 'unique_name', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM ttypes GROUP BY name HAVING count(*) > 1 OR name IS NULL))
UNION ALL SELECT 'build_periods', 'unique_name', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM periods GROUP BY name HAVING count(*) > 1 OR name IS NULL))
UNION ALL SELECT 'layouts', 'unique_name', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM layouts GROUP BY name HAVING count(*) > 1 OR name IS NULL))
UNION ALL SELECT 'localities', 'fk_county_id', (SELECT count(*) FROM localities WHERE county_id IS NOT NULL AND county_id NOT IN (SELECT county_id FROM counties))
UNION ALL SELECT 'listings', 'fk_locality_id', (SELECT count(*) FROM listings WHERE locality_id IS NOT NULL AND locality_id NOT IN (SELECT locality_id FROM localities))
UNION ALL SELECT 'listings', 'fk_property_type_id', (SELECT count(*) FROM listings WHERE property_type_id IS NOT NULL AND property_type_id NOT IN (SELECT property_type_id FROM ptypes))
UNION ALL SELECT 'listings', 'fk_transaction_type_id', (SELECT count(*) FROM listings WHERE transaction_type_id IS NOT NULL AND transaction_type_id NOT IN (SELECT transaction_type_id FROM ttypes))
UNION ALL SELECT 'listings', 'fk_build_period_id', (SELECT count(*) FROM listings WHERE build_period_id IS NOT NULL AND build_period_id NOT IN (SELECT build_period_id FROM periods))
UNION ALL SELECT 'listings', 'fk_layout_id', (SELECT count(*) FROM listings WHERE layout_id IS NOT NULL AND layout_id NOT IN (SELECT layout_id FROM layouts))
UNION ALL SELECT 'listings', 'fk_raw_id', (SELECT count(*) FROM listings WHERE raw_id IS NOT NULL AND raw_id NOT IN (SELECT raw_id FROM raw))
UNION ALL SELECT 'listing_history', 'fk_listing_id', (SELECT count(*) FROM history WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM listings))
UNION ALL SELECT 'listing_images', 'fk_listing_id', (SELECT count(*) FROM images WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM listings))
