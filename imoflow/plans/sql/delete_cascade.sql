-- Rows removed and left per table after the removal requests: a listing request removes every listing with
-- that landed url with its history and images; a county request removes the county and its localities.
WITH l AS (SELECT * FROM @land_listing_batches@ x),
gone AS (SELECT DISTINCT l.raw_id FROM l JOIN (SELECT DISTINCT url FROM removals WHERE kind = 'listing' AND url IS NOT NULL) r USING (url)),
img AS (SELECT * FROM @explode_images@ y),
cty AS (SELECT * FROM @upsert_counties@ z),
loc AS (SELECT * FROM @upsert_localities@ w),
gone_cty AS (SELECT DISTINCT c.county_id FROM cty c JOIN (SELECT array_to_string(list_transform(regexp_extract_all(trim(translate(county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS name FROM removals WHERE kind = 'county') r USING (name))
SELECT 'listings' AS table_name, (SELECT count(*) FROM gone) AS removed, (SELECT count(*) FROM l) - (SELECT count(*) FROM gone) AS remaining
UNION ALL SELECT 'listing_history', (SELECT count(*) FROM gone), (SELECT count(*) FROM l) - (SELECT count(*) FROM gone)
UNION ALL SELECT 'listing_images', (SELECT count(*) FROM img WHERE raw_id IN (SELECT raw_id FROM gone)),
                 (SELECT count(*) FROM img WHERE raw_id NOT IN (SELECT raw_id FROM gone))
UNION ALL SELECT 'counties', (SELECT count(*) FROM gone_cty), (SELECT count(*) FROM cty) - (SELECT count(*) FROM gone_cty)
UNION ALL SELECT 'localities', (SELECT count(*) FROM loc WHERE county_id IN (SELECT county_id FROM gone_cty)),
                 (SELECT count(*) FROM loc WHERE county_id NOT IN (SELECT county_id FROM gone_cty))
