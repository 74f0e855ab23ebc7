-- Places by clean name: each localities row and each listing counts for the one place it merges into.
WITH old AS (SELECT county, locality, count(*) AS n FROM @normalize_landing@ l WHERE county IS NOT NULL AND locality IS NOT NULL GROUP BY ALL),
cleaned AS (
  SELECT *, nullif(regexp_replace(regexp_replace(county, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), '^([ ,]|Judetul )+|[ ,]+$', '', 'g'), '') AS c,
         nullif(regexp_replace(regexp_replace(locality, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), '^[ ,]+|[ ,]+$', '', 'g'), '') AS l
  FROM old),
named AS (SELECT *, CASE WHEN c IN ('Municipiul Bucuresti', 'Bucuresti Ilfov') THEN 'Bucuresti' ELSE coalesce(c, county) END AS new_county, replace(l, 'Sectorul ', 'Sector ') AS s FROM cleaned)
SELECT new_county AS county,
       CASE WHEN l IS NULL THEN locality WHEN new_county <> 'Bucuresti' THEN l WHEN contains(s, 'Bucuresti') THEN s ELSE 'Bucuresti, ' || s END AS locality,
       count(*) AS n_merged, CAST(sum(n) AS BIGINT) AS n_listings
FROM named GROUP BY 1, 2
