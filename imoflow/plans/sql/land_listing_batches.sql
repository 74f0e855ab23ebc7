-- The earliest day, lowest feed rank, smallest url (NULL last) and smallest record id wins each fingerprint.
SELECT raw_id, record_id, url, county, city, area, floor, build_period, build_year, layout, rooms, price,
       transaction_type, property_type, platform, seen_on, false AS processed, image_urls
FROM @_valid_records@ v
QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY seen_on, feed_rank, url NULLS LAST, record_id) = 1
