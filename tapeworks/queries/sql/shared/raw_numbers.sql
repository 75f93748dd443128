-- Raw trades with their numeric text and their clocks typed.
SELECT *, s AS symbol, t AS trade_id,
       CASE WHEN regexp_full_match(p, @numeric_pattern) THEN try_cast(trim(p) AS DOUBLE) END AS price_usd,
       CASE WHEN regexp_full_match(q, @numeric_pattern) THEN try_cast(trim(q) AS DOUBLE) END AS quantity,
       date_trunc('second', epoch_ms(e_time)) AS event_timestamp,
       make_timestamp(epoch_us(arrival_ts)) AS arrived
FROM raw_trades
