WITH copies AS (
    SELECT true AS streamed, s, t, e_time, price_usd FROM @messages WHERE sequence_number IS NOT NULL
    UNION ALL
    SELECT false, s, t, e_time, price_usd FROM @raw_numbers
), trades AS (
    SELECT s AS symbol, date_trunc('hour', epoch_ms(min(e_time))) AS trade_hour,
           bool_or(streamed) AS in_stream, bool_or(NOT streamed) AS in_raw,
           min(price_usd) FILTER (streamed AND isfinite(price_usd)) AS stream_price,
           min(price_usd) FILTER (NOT streamed AND isfinite(price_usd)) AS raw_price
    FROM copies WHERE s IS NOT NULL AND t IS NOT NULL GROUP BY s, t
)
SELECT symbol, trade_hour, count(*) FILTER (in_stream AND in_raw) AS in_both,
       count(*) FILTER (NOT in_raw) AS stream_only, count(*) FILTER (NOT in_stream) AS raw_only,
       count(*) FILTER (stream_price <> raw_price) AS price_mismatches
FROM trades
GROUP BY ALL
