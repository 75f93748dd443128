WITH copies AS (
    SELECT *, (price_usd, quantity, m, event_timestamp) AS contents,
           row_number() OVER (PARTITION BY s, t ORDER BY arrived, e_time, price_usd, quantity, m) AS turn,
           count(*) OVER (PARTITION BY s, t) AS turns
    FROM @facts WHERE t IS NOT NULL AND e_time IS NOT NULL
), ends AS (
    SELECT *, count(DISTINCT contents) OVER (PARTITION BY s, t) > 1 AS is_corrected FROM copies WHERE turn IN (1, turns)
)
SELECT symbol, trade_hour, count(DISTINCT t) FILTER (is_corrected) AS corrected_trades,
       count(*) FILTER (turn = turns) AS trade_count, sum(quantity) FILTER (turn = turns) AS total_quantity,
       sum(trade_value_usd) FILTER (turn = turns) AS total_volume_usd,
       sum(trade_value_usd) FILTER (turn = 1) AS previous_volume_usd
FROM ends
GROUP BY ALL
HAVING corrected_trades > 0
