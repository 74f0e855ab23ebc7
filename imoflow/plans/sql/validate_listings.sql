-- Location first (city and county non-blank after trimming Unicode white space), then a positive price.
WITH r AS (SELECT DISTINCT ON (record_id) * FROM listing_batches),
c AS (
  SELECT record_id,
         CASE WHEN city IS NULL OR county IS NULL
                OR regexp_replace(city, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') = ''
                OR regexp_replace(county, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') = '' THEN 'no_location'
              WHEN price IS NULL OR price <= 0 THEN 'bad_price' END AS reason
  FROM r
)
SELECT record_id, reason IS NULL AS valid, reason FROM c
