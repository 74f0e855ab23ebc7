-- imobiliare.ro type, county and city from the non-empty trimmed crumbs by position; two or three crumbs fail.
WITH k AS (
  SELECT field_id, list_filter(list_transform(coalesce(crumbs, []), lambda x: regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), lambda x: x <> '') AS c
  FROM listing_fields WHERE platform = 'imobiliare.ro'
)
SELECT field_id,
       CASE WHEN len(c) >= 4 THEN c[2] END AS property_type,
       CASE WHEN len(c) >= 4 THEN c[3] END AS county,
       CASE WHEN len(c) >= 4 THEN c[4] END AS city
FROM k WHERE len(c) NOT IN (2, 3)
