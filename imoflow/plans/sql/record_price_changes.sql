-- For a new price read on 2024-04-01: the active row closed as modificat, and a new activ row at that price.
WITH a AS (SELECT * FROM @_attached_check_day@ x WHERE observed_price IS NOT NULL AND observed_price <> 0 AND observed_price <> fact_price),
h AS (SELECT * FROM @_history_before_check_day@ y),
cur AS (SELECT * FROM h WHERE status = 'activ' QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY version DESC) = 1),
n AS (SELECT raw_id, max(version) AS last_version FROM h GROUP BY raw_id)
SELECT cur.raw_id, cur.version, cur.price, 'modificat' AS status, cur.valid_from, DATE '2024-04-01' AS valid_to
FROM a JOIN cur USING (raw_id)
UNION ALL
SELECT a.raw_id, CAST(coalesce(n.last_version, 0) + 1 AS INTEGER), a.observed_price, 'activ', DATE '2024-04-01', CAST(NULL AS DATE)
FROM a LEFT JOIN n USING (raw_id)
