-- First and latest price, number of changes and last change day of each listing with two or more versions.
SELECT raw_id,
       arg_min(price, version) AS first_price,
       arg_max(price, version) AS last_price,
       CAST(count(*) - 1 AS INTEGER) AS n_changes,
       100.0 * (arg_max(price, version) - arg_min(price, version)) / arg_min(price, version) AS change_pct,
       arg_max(valid_from, version) AS last_change_on
FROM @replay_history@ h
GROUP BY raw_id HAVING count(*) >= 2
