-- Whole area of every area text by 0-based position: the first digit run, where '.ddd' groups thousands
-- unless another digit follows the three (then the number ends before that dot).
WITH t AS (SELECT field_id, area_texts AS a, unnest(range(1, len(area_texts) + 1)) AS i FROM listing_fields),
m AS (SELECT field_id, i, a[i] AS s, regexp_extract(a[i], '[0-9]+(?:\.[0-9]{3})*') AS m FROM t)
SELECT field_id, CAST(i - 1 AS INTEGER) AS position,
       TRY_CAST(NULLIF(replace(
         CASE WHEN m <> '' AND regexp_matches(substr(s, instr(s, m) + length(m), 1), '^[0-9]$')
              THEN regexp_replace(m, '\.[0-9]{3}$', '') ELSE m END, '.', ''), '') AS INTEGER) AS area
FROM m
