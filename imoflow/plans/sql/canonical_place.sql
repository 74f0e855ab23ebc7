-- Canonical county and city: diacritics folded, edge spaces trimmed, each run of letters and digits title-cased.
SELECT record_id, array_to_string(list_transform(regexp_extract_all(trim(translate(county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS county, array_to_string(list_transform(regexp_extract_all(trim(translate(city, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS city
FROM (SELECT DISTINCT ON (record_id) * FROM listing_batches)
