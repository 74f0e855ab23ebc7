-- imobiliare.ro layout: the first trimmed amenity naming a layout, original case kept.
SELECT field_id,
       list_filter(list_transform(coalesce(amenities, []), lambda x: regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), lambda x: regexp_matches(lower(x), 'decomandat|semidecomandat|nedecomandat|circular'))[1] AS layout
FROM listing_fields WHERE platform = 'imobiliare.ro'
