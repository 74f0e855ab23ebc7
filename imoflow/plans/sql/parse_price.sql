-- First digit and the run of digits, dots and (no-break) spaces after it, separators dropped.
SELECT field_id,
       TRY_CAST(NULLIF(regexp_replace(regexp_extract(price_text, '[0-9][0-9. \x{00A0}\x{202F}]*'), '[. \x{00A0}\x{202F}]', '', 'g'), '') AS BIGINT) AS price
FROM listing_fields
