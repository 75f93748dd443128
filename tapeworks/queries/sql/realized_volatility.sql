WITH closes AS (
    SELECT symbol, CAST(event_timestamp AS DATE) AS event_date, date_trunc('minute', event_timestamp) AS start,
           last(price_usd ORDER BY e_time, t NULLS FIRST, price_usd) AS price
    FROM @market_trades GROUP BY ALL
), moves AS (
    SELECT *, ln(price / lag(price) OVER today) AS change, price / max(price) OVER today AS of_peak
    FROM closes
    WINDOW today AS (PARTITION BY symbol, event_date ORDER BY start)
)
SELECT symbol, event_date, count(*) AS traded_minutes, sqrt(sum(change * change)) AS volatility,
       min(of_peak) AS trough_ratio
FROM moves
GROUP BY ALL
