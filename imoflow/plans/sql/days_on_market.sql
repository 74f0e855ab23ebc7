-- Per canonical county: listings found gone, mean and largest days from publication to the gone day.
WITH gone AS (SELECT raw_id, valid_to FROM @replay_history@ h WHERE status = 'inactiv'),
l AS (SELECT raw_id, array_to_string(list_transform(regexp_extract_all(trim(translate(county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST')), '[\pL\pN]+|[^\pL\pN]+'), lambda s: upper(s[1]) || lower(s[2:])), '') AS county, seen_on FROM @land_listing_batches@ x)
SELECT county, count(*) AS n_gone, avg(date_diff('day', seen_on, valid_to)) AS avg_days,
       CAST(max(date_diff('day', seen_on, valid_to)) AS INTEGER) AS max_days
FROM gone JOIN l USING (raw_id) GROUP BY county
