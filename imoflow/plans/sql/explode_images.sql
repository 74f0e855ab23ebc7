-- Every ';'-separated token of a non-empty image list with its 0-based position; over-long tokens left out.
WITH s AS (SELECT raw_id, string_split(image_urls, ';') AS toks FROM @land_listing_batches@ l WHERE image_urls <> ''),
t AS (SELECT raw_id, toks, unnest(range(1, len(toks) + 1)) AS i FROM s)
SELECT raw_id, CAST(i - 1 AS INTEGER) AS position, toks[i] AS url FROM t WHERE length(toks[i]) <= 1000
