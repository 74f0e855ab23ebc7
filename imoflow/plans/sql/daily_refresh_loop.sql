-- Applying every observation day in order leaves the replayed history of the listings seen by the last day.
SELECT h.* FROM @replay_history@ h
JOIN @land_listing_batches@ l USING (raw_id)
WHERE l.seen_on <= (SELECT max(observed_on) FROM observations)
