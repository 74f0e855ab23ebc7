-- OLX 'Label: value' lines pivoted by case-sensitive label prefix (last line wins); rows with an area line
-- lacking a colon or a digit after it are left out; rooms from a 'Camere' line only for houses, and a
-- separate rooms line overrides it for any type.
WITH k AS (
  SELECT f.field_id, f.rooms_line, b.property_type AS pt,
         list_transform(coalesce(f.attribute_lines, []), lambda l: regexp_replace(l, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')) AS t
  FROM listing_fields f JOIN @classify_breadcrumbs@ b USING (field_id)
),
q AS (
  SELECT * FROM k
  WHERE len(list_filter(t, lambda l: starts_with(l, 'Suprafata utila')
        AND (NOT contains(l, ':') OR NOT regexp_matches(substr(l, instr(l, ':') + 1), '[0-9]')))) = 0
),
v AS (
  SELECT field_id, regexp_replace(rooms_line, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') AS rl, pt,
         CASE WHEN contains(list_filter(t, lambda l: starts_with(l, 'Suprafata utila'))[-1], ':') THEN regexp_replace(substr(list_filter(t, lambda l: starts_with(l, 'Suprafata utila'))[-1], instr(list_filter(t, lambda l: starts_with(l, 'Suprafata utila'))[-1], ':') + 1), '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') END AS area_v, CASE WHEN contains(list_filter(t, lambda l: starts_with(l, 'Etaj'))[-1], ':') THEN regexp_replace(substr(list_filter(t, lambda l: starts_with(l, 'Etaj'))[-1], instr(list_filter(t, lambda l: starts_with(l, 'Etaj'))[-1], ':') + 1), '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') END AS floor,
         CASE WHEN contains(list_filter(t, lambda l: starts_with(l, 'An constructie'))[-1], ':') THEN regexp_replace(substr(list_filter(t, lambda l: starts_with(l, 'An constructie'))[-1], instr(list_filter(t, lambda l: starts_with(l, 'An constructie'))[-1], ':') + 1), '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') END AS build_period, CASE WHEN contains(list_filter(t, lambda l: starts_with(l, 'Compartimentare'))[-1], ':') THEN regexp_replace(substr(list_filter(t, lambda l: starts_with(l, 'Compartimentare'))[-1], instr(list_filter(t, lambda l: starts_with(l, 'Compartimentare'))[-1], ':') + 1), '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') END AS layout,
         CASE WHEN contains(list_filter(t, lambda l: starts_with(l, 'Camere'))[-1], ':') THEN regexp_replace(substr(list_filter(t, lambda l: starts_with(l, 'Camere'))[-1], instr(list_filter(t, lambda l: starts_with(l, 'Camere'))[-1], ':') + 1), '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') END AS rooms_attr
  FROM q
)
SELECT field_id, TRY_CAST(NULLIF(regexp_replace(area_v, '[^0-9]', '', 'g'), '') AS INTEGER) AS area, floor, build_period, layout,
       CASE WHEN starts_with(rl, 'Camere') THEN CASE WHEN contains(rl, ':') THEN regexp_replace(substr(rl, instr(rl, ':') + 1), '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') END WHEN pt = 'Casa' THEN rooms_attr END AS rooms
FROM v
