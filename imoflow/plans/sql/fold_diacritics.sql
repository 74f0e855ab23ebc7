-- Counties and cities with the fourteen Romanian diacritic letters replaced by plain letters.
SELECT record_id,
       translate(county, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST') AS county,
       translate(city, 'ăâîșțşţĂÂÎȘȚŞŢ', 'aaiststAAISTST') AS city
FROM (SELECT DISTINCT ON (record_id) * FROM listing_batches)
