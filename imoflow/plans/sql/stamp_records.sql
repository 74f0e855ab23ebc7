-- Extracted records stamped with their feed's platform and fixed types, scrape day and unprocessed flag.
SELECT x.field_id, x.url, f.platform, x.scraped_on AS seen_on, false AS processed, f.transaction_type, f.property_type
FROM listing_fields x LEFT JOIN feeds f USING (feed_id)
