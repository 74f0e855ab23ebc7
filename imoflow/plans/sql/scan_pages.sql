-- Every stored page with its size in characters and its feed's platform, rank and fixed types.
SELECT p.snapshot_id, p.feed_id, p.kind, p.url, p.final_url, p.fetch_error, p.fetched_at,
       CAST(length(p.html) AS INTEGER) AS html_chars, f.platform, f.feed_rank, f.transaction_type, f.property_type
FROM page_snapshots p LEFT JOIN feeds f USING (feed_id)
