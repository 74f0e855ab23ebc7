-- Ground floor written as '0' when the floor is exactly 'parter' in any case.
SELECT record_id, CASE WHEN lower(floor) = 'parter' THEN '0' ELSE floor END AS floor
FROM (SELECT DISTINCT ON (record_id) * FROM listing_batches)
