-- Each url's result of 2024-04-01: its latest check that day.
SELECT url, price AS observed_price FROM observations WHERE url IS NOT NULL AND observed_on = DATE '2024-04-01'
QUALIFY row_number() OVER (PARTITION BY url ORDER BY checked_at DESC, obs_id DESC) = 1
