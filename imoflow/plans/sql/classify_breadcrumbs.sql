-- OLX transaction type, property type and rooms from the breadcrumbs, read in order; later crumbs overwrite,
-- and while the type is Apartament each crumb sets rooms to its digits.
SELECT field_id, s.tt AS transaction_type, s.pt AS property_type, s.rooms AS rooms
FROM (
  SELECT field_id, list_reduce(coalesce(crumbs, []), lambda acc, x: {
      'tt': CASE WHEN contains(lower(regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'vanzare') THEN 'vanzare'
                 WHEN contains(lower(regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'inchiriere') OR contains(lower(regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'inchiriat') THEN 'inchiriere' ELSE acc.tt END,
      'pt': CASE WHEN contains(lower(regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'apartamente') THEN 'Apartament' WHEN contains(lower(regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'case') THEN 'Casa'
                 WHEN contains(lower(regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'terenuri') THEN 'Teren' ELSE acc.pt END,
      'rooms': CASE WHEN (CASE WHEN contains(lower(regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'apartamente') THEN 'Apartament' WHEN contains(lower(regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'case') THEN 'Casa'
                               WHEN contains(lower(regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), 'terenuri') THEN 'Teren' ELSE acc.pt END) = 'Apartament'
                    THEN regexp_replace(lower(regexp_replace(x, '^[\s\x{000B}\x{0085}\p{Z}]+|[\s\x{000B}\x{0085}\p{Z}]+$', '', 'g')), '[^0-9]', '', 'g') ELSE acc.rooms END
    }, {'tt': NULL::VARCHAR, 'pt': NULL::VARCHAR, 'rooms': NULL::VARCHAR}) AS s
  FROM listing_fields WHERE platform = 'OLX'
)
