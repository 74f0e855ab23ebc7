-- Every delivered row with its feed's rank.
SELECT b.record_id, b.feed_id, f.feed_rank FROM listing_batches b LEFT JOIN feeds f USING (feed_id)
