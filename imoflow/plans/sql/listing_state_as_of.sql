-- Each listing's row covering 2024-05-01 (highest version); a modificat row then was the active one.
SELECT raw_id, version, price, CASE WHEN status = 'inactiv' THEN 'inactiv' ELSE 'activ' END AS status
FROM @replay_history@ h
WHERE valid_from <= DATE '2024-05-01' AND (valid_to IS NULL OR DATE '2024-05-01' < valid_to)
QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY version DESC) = 1
