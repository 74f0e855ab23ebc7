-- Active rows of listings found gone on 2024-04-01, closed as inactiv on that day.
WITH cur AS (SELECT * FROM @_history_before_check_day@ h WHERE status = 'activ'
             QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY version DESC) = 1)
SELECT cur.raw_id, cur.version, cur.price, 'inactiv' AS status, cur.valid_from, DATE '2024-04-01' AS valid_to
FROM @_attached_check_day@ a JOIN cur USING (raw_id)
WHERE a.observed_price IS NULL
