-- Records that fail their portal's extraction, with the first reason that applies.
WITH k AS (
  SELECT field_id, platform,
    CASE
      WHEN platform = 'OLX' AND (city_text IS NULL OR regexp_replace(city_text, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') = '' OR county_text IS NULL OR regexp_replace(county_text, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') = '') THEN 'location'
      WHEN platform = 'OLX' AND len(list_filter(list_transform(coalesce(attribute_lines, []), lambda l: regexp_replace(l, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')),
             lambda l: starts_with(l, 'Suprafata utila') AND (NOT contains(l, ':') OR NOT regexp_matches(substr(l, instr(l, ':') + 1), '[0-9]')))) > 0 THEN 'area'
      WHEN platform = 'imobiliare.ro' AND len(list_filter(list_transform(coalesce(crumbs, []), lambda x: regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), lambda x: x <> '')) IN (2, 3) THEN 'breadcrumbs'
    END AS reason
  FROM listing_fields
)
SELECT field_id, platform, reason FROM k WHERE reason IS NOT NULL
