-- Storia detail cells, lower-cased and read in order, routed by their first matching rule; later cells overwrite.
SELECT field_id, s.floor AS floor, s.build_year AS build_year, s.build_period AS build_period, s.rooms AS rooms
FROM (
  SELECT field_id, list_reduce(coalesce(detail_cells, []), lambda acc, x: {
      'floor': CASE WHEN (contains(lower(x), 'etaj') OR contains(lower(x), 'parter') OR contains(lower(x), 'demisol')) THEN CASE WHEN contains(lower(split_part(lower(x), '/', 1)), 'demisol') THEN 'Demisol' WHEN contains(lower(split_part(lower(x), '/', 1)), 'parter') THEN 'Parter' WHEN contains(lower(split_part(lower(x), '/', 1)), 'mansard') THEN 'Mansarda' WHEN regexp_extract(lower(split_part(lower(x), '/', 1)), '[0-9]+') = '' THEN NULL ELSE coalesce(NULLIF(ltrim(regexp_extract(lower(split_part(lower(x), '/', 1)), '[0-9]+'), '0'), ''), '0') END ELSE acc.floor END,
      'build_year': CASE WHEN (NOT (contains(lower(x), 'etaj') OR contains(lower(x), 'parter') OR contains(lower(x), 'demisol')) AND (contains(lower(x), 'anul construc') OR contains(lower(x), 'an construc')) AND regexp_extract(lower(x), '[0-9]{4}') <> '') THEN regexp_extract(lower(x), '[0-9]{4}') ELSE acc.build_year END,
      'build_period': CASE WHEN (NOT (contains(lower(x), 'etaj') OR contains(lower(x), 'parter') OR contains(lower(x), 'demisol')) AND (contains(lower(x), 'anul construc') OR contains(lower(x), 'an construc')) AND regexp_extract(lower(x), '[0-9]{4}') <> '') THEN (CASE WHEN CAST(regexp_extract(lower(x), '[0-9]{4}') AS INTEGER) < 1977 THEN 'Inainte de 1977' WHEN CAST(regexp_extract(lower(x), '[0-9]{4}') AS INTEGER) <= 1989 THEN '1977 - 1990'
                                                 WHEN CAST(regexp_extract(lower(x), '[0-9]{4}') AS INTEGER) <= 2000 THEN '1990 - 2000' ELSE 'Dupa 2000' END) ELSE acc.build_period END,
      'rooms': CASE WHEN (NOT (contains(lower(x), 'etaj') OR contains(lower(x), 'parter') OR contains(lower(x), 'demisol')) AND NOT (contains(lower(x), 'anul construc') OR contains(lower(x), 'an construc')) AND contains(lower(x), 'camere') AND regexp_extract(lower(x), '[0-9]+') <> '') THEN coalesce(NULLIF(ltrim(regexp_extract(lower(x), '[0-9]+'), '0'), ''), '0') ELSE acc.rooms END
    }, {'floor': NULL::VARCHAR, 'build_year': NULL::VARCHAR, 'build_period': NULL::VARCHAR, 'rooms': NULL::VARCHAR}) AS s
  FROM listing_fields WHERE platform = 'Storia'
)
