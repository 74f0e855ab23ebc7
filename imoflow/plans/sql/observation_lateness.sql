-- Per check day: results, late results, largest delay in days, results for urls never delivered.
WITH o AS (SELECT DISTINCT ON (obs_id) * FROM observations),
known AS (SELECT DISTINCT url FROM listing_batches WHERE url IS NOT NULL)
SELECT o.observed_on,
       count(*) AS n,
       count(*) FILTER (WHERE CAST(o.checked_at AS DATE) > o.observed_on) AS n_late,
       CAST(coalesce(max(greatest(date_diff('day', o.observed_on, CAST(o.checked_at AS DATE)), 0)), 0) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE k.url IS NULL) AS n_unknown_url
FROM o LEFT JOIN known k ON o.url = k.url
GROUP BY o.observed_on
