-- Accepted gallery sources in first-seen order, repeats dropped, joined with ';'.
WITH k AS (
  SELECT field_id,
         list_filter(coalesce(image_srcs, []), lambda s: s IS NOT NULL AND s <> '' AND CASE
             WHEN platform IN ('OLX', 'Storia') THEN contains(s, 'apollo.olxcdn.com')
             WHEN platform = 'imobiliare.ro' THEN regexp_matches(s, 'roamcdn\.net.*gallery-main')
             ELSE false END) AS kept
  FROM listing_fields
)
SELECT field_id, array_to_string(list_filter(kept, lambda s, i: list_position(kept, s) = i), ';') AS image_urls FROM k
