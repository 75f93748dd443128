SELECT sequence_number, if(is_corrupt, 'malformed_json', 'bad_number') AS error_type, data,
       strftime(arrived, '%Y') AS year, strftime(arrived, '%m') AS month,
       strftime(arrived, '%d') AS day, strftime(arrived, '%H') AS hour
FROM @messages
WHERE sequence_number IS NOT NULL
  AND (is_corrupt OR (p IS NOT NULL AND price_usd IS NULL) OR (q IS NOT NULL AND quantity IS NULL))
