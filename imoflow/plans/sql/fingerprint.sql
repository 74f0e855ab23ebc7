-- SHA-256 of the eight identifying attributes, lower-cased, NULL as '~', joined by U+001F.
SELECT record_id,
       sha256(concat_ws(chr(31),
         coalesce(lower(city), '~'), coalesce(lower(county), '~'), coalesce(lower(property_type), '~'),
         coalesce(lower(CAST(area AS VARCHAR)), '~'), coalesce(lower(floor), '~'), coalesce(lower(rooms), '~'),
         coalesce(lower(build_period), '~'), coalesce(lower(transaction_type), '~'))) AS raw_id
FROM (SELECT DISTINCT ON (record_id) * FROM listing_batches)
