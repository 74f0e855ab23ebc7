-- Construction year (first four consecutive digits) and its period label.
WITH y AS (
  SELECT record_id, TRY_CAST(NULLIF(regexp_extract(build_year, '[0-9]{4}'), '') AS INTEGER) AS year
  FROM (SELECT DISTINCT ON (record_id) * FROM listing_batches)
)
SELECT record_id, year,
       CASE WHEN year IS NULL THEN NULL
            WHEN year < 1977 THEN 'Inainte de 1977'
            WHEN year <= 1989 THEN '1977 - 1990'
            WHEN year <= 2000 THEN '1990 - 2000'
            ELSE 'Dupa 2000' END AS build_period
FROM y
