-- Each listing's active row (highest version among activ rows).
SELECT raw_id, version, price, valid_from
FROM @replay_history@ h
WHERE status = 'activ'
QUALIFY row_number() OVER (PARTITION BY raw_id ORDER BY version DESC) = 1
