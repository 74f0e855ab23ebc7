-- Listings to re-check on 2024-04-01.
SELECT raw_id, url FROM @_watch_check_day@ w
