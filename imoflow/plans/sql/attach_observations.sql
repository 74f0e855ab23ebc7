-- A day's results matched to the watched listings by url.
SELECT raw_id, url, observed_price, fact_price FROM @_attached_check_day@ a
