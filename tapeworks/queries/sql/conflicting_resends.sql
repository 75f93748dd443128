SELECT s AS symbol, t AS trade_id, count(*) AS copies, count(DISTINCT (e_time, p, q, m)) AS versions,
       make_timestamp(epoch_us(min(arrival_ts))) AS first_arrival,
       make_timestamp(epoch_us(max(arrival_ts))) AS last_arrival
FROM raw_trades
WHERE s IS NOT NULL AND t IS NOT NULL
GROUP BY s, t
HAVING versions > 1
