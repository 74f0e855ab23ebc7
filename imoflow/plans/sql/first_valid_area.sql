-- Storia area: the first candidate text (with 'm²' or 'Suprafata') that reads as a non-zero number, else the last read.
WITH k AS (
  SELECT field_id, list_filter(coalesce(area_texts, []), lambda t: contains(t, 'm²') OR contains(t, 'Suprafata')) AS c
  FROM listing_fields WHERE platform = 'Storia'
),
v AS (SELECT field_id, c, list_transform(c, lambda t: TRY_CAST(NULLIF(replace(CASE WHEN regexp_extract(t, '[0-9]+(?:\.[0-9]{3})*') <> '' AND regexp_matches(substr(t, instr(t, regexp_extract(t, '[0-9]+(?:\.[0-9]{3})*')) + length(regexp_extract(t, '[0-9]+(?:\.[0-9]{3})*')), 1), '^[0-9]$') THEN regexp_replace(regexp_extract(t, '[0-9]+(?:\.[0-9]{3})*'), '\.[0-9]{3}$', '') ELSE regexp_extract(t, '[0-9]+(?:\.[0-9]{3})*') END, '.', ''), '') AS INTEGER)) AS a FROM k)
SELECT field_id, CASE WHEN len(c) = 0 THEN NULL ELSE coalesce(list_filter(a, lambda x: x IS NOT NULL AND x <> 0)[1], a[-1]) END AS area
FROM v
