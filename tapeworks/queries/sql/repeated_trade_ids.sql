SELECT trade_id, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM @facts
GROUP BY trade_id
HAVING count(trade_id) > 1
