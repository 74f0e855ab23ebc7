-- Every NOT NULL and length violation of the landing rules, once per (record, column, rule).
WITH r AS (SELECT DISTINCT ON (record_id) * FROM listing_batches),
v AS (
  SELECT record_id, 'county' AS column_name, 'not_null' AS rule FROM r WHERE county IS NULL
  UNION SELECT record_id, 'city', 'not_null' FROM r WHERE city IS NULL
  UNION SELECT record_id, 'price', 'not_null' FROM r WHERE price IS NULL
  UNION SELECT record_id, 'seen_on', 'not_null' FROM r WHERE seen_on IS NULL
  UNION SELECT record_id, 'url', 'max_length' FROM r WHERE length(url) > 500
  UNION SELECT record_id, 'image_urls', 'max_length' FROM r WHERE length(image_urls) > 4000
  UNION SELECT record_id, 'transaction_type', 'max_length' FROM r WHERE length(transaction_type) > 50
  UNION SELECT record_id, 'property_type', 'max_length' FROM r WHERE length(property_type) > 50
  UNION SELECT record_id, 'platform', 'max_length' FROM r WHERE length(platform) > 50
  UNION SELECT record_id, 'county', 'max_length' FROM r WHERE length(county) > 255
  UNION SELECT record_id, 'city', 'max_length' FROM r WHERE length(city) > 255
  UNION SELECT record_id, 'floor', 'max_length' FROM r WHERE length(floor) > 255
  UNION SELECT record_id, 'build_period', 'max_length' FROM r WHERE length(build_period) > 255
  UNION SELECT record_id, 'build_year', 'max_length' FROM r WHERE length(build_year) > 255
  UNION SELECT record_id, 'layout', 'max_length' FROM r WHERE length(layout) > 255
  UNION SELECT record_id, 'rooms', 'max_length' FROM r WHERE length(rooms) > 255
)
SELECT record_id, column_name, rule FROM v
