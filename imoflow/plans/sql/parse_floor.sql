-- Floor before any '/', as Demisol, Parter, Mansarda or the first number without leading zeros.
WITH f AS (
  SELECT record_id, floor, lower(split_part(floor, '/', 1)) AS head
  FROM (SELECT DISTINCT ON (record_id) * FROM listing_batches)
)
SELECT record_id,
       CASE WHEN floor IS NULL THEN NULL
            WHEN head LIKE '%demisol%' THEN 'Demisol'
            WHEN head LIKE '%parter%' THEN 'Parter'
            WHEN head LIKE '%mansard%' THEN 'Mansarda'
            WHEN regexp_extract(head, '[0-9]+') = '' THEN NULL
            ELSE COALESCE(NULLIF(ltrim(regexp_extract(head, '[0-9]+'), '0'), ''), '0') END AS floor
FROM f
