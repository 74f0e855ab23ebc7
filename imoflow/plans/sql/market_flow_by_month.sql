-- Listings on the market, new, gone and repriced, counted per month from their dates.
WITH h AS (SELECT * FROM @replay_history@ x),
l AS (SELECT v.county, v.transaction_type, b.seen_on AS came, g.valid_to AS went, v.raw_id
      FROM @listing_view@ v JOIN @land_listing_batches@ b USING (raw_id)
      LEFT JOIN (SELECT raw_id, valid_to FROM h WHERE status = 'inactiv') g USING (raw_id)),
r AS (SELECT l.county, l.transaction_type, date_trunc('month', h.valid_to) AS month, count(*) AS n
      FROM h JOIN l USING (raw_id) WHERE h.status = 'modificat' GROUP BY ALL),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(came) FROM l)),
             date_trunc('month', greatest((SELECT max(came) FROM l), (SELECT max(valid_to) FROM h))), INTERVAL 1 MONTH)) AS DATE) AS month),
c AS (SELECT l.county, l.transaction_type, m.month,
             count(*) FILTER (came < m.month AND coalesce(went >= m.month, true)) AS opening,
             count(*) FILTER (date_trunc('month', came) = m.month) AS n_new,
             count(*) FILTER (date_trunc('month', went) = m.month) AS n_gone
      FROM l, m GROUP BY ALL)
SELECT c.county, c.transaction_type, c.month, opening, n_new, n_gone, opening + n_new - n_gone AS closing, coalesce(r.n, 0) AS n_repriced
FROM c LEFT JOIN r ON c.month = r.month AND c.county IS NOT DISTINCT FROM r.county
                  AND c.transaction_type IS NOT DISTINCT FROM r.transaction_type
