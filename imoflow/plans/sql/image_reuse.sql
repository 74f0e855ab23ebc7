-- Image URLs (non-empty, exact) attached to two or more landed listings.
SELECT url, count(DISTINCT raw_id) AS n_listings FROM @explode_images@ e
WHERE url <> '' GROUP BY url HAVING count(DISTINCT raw_id) >= 2
