-- imobiliare.ro construction year (first four digits) and rooms (integer text, else verbatim) from labelled cells.
WITH k AS (
  SELECT field_id,
         list_filter(coalesce(detail_cells, []), lambda c: starts_with(lower(regexp_replace(c, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'an constr'))[-1] AS y,
         list_filter(coalesce(detail_cells, []), lambda c: starts_with(lower(regexp_replace(c, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'nr. cam'))[-1] AS r
  FROM listing_fields WHERE platform = 'imobiliare.ro'
),
v AS (SELECT field_id, CASE WHEN contains(y, ':') THEN regexp_replace(substr(y, instr(y, ':') + 1), '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') END AS yv, CASE WHEN contains(r, ':') THEN regexp_replace(substr(r, instr(r, ':') + 1), '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g') END AS rv FROM k)
SELECT field_id, TRY_CAST(NULLIF(regexp_extract(yv, '[0-9]{4}'), '') AS INTEGER) AS build_year,
       CASE WHEN regexp_matches(rv, '^[+-]?[0-9]+$') AND TRY_CAST(rv AS BIGINT) IS NOT NULL THEN CAST(CAST(rv AS BIGINT) AS VARCHAR) ELSE rv END AS rooms
FROM v
