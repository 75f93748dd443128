WITH closes AS (
    SELECT symbol, date_trunc('minute', event_timestamp) AS start,
           last(price_usd ORDER BY e_time, t NULLS FIRST, price_usd) AS price
    FROM @market_trades GROUP BY ALL
), recent AS (
    SELECT *, list(price) OVER (PARTITION BY symbol ORDER BY start ROWS 49 PRECEDING) AS latest FROM closes
), signals AS (
    SELECT *, len(latest) >= slow_closes
              AND list_avg(latest[-fast_closes:]) > 1.000000001 * list_avg(latest[-slow_closes:]) AS holds
    FROM (SELECT *, unnest([5, 5, 10, 10]) AS fast_closes, unnest([20, 50, 20, 50]) AS slow_closes FROM recent)
), steps AS (
    SELECT *, if(lag(holds, 1, false) OVER rule, price / lag(price) OVER rule, 1) AS factor,
           lag(holds, 1, false) OVER rule AND NOT lag(holds, 2, false) OVER rule AS enters
    FROM signals WINDOW rule AS (PARTITION BY symbol, fast_closes, slow_closes ORDER BY start)
), equities AS (
    SELECT *, product(factor) OVER (PARTITION BY symbol, fast_closes, slow_closes ORDER BY start) AS equity FROM steps
), falls AS (
    SELECT *, equity / max(equity) OVER (PARTITION BY symbol, fast_closes, slow_closes ORDER BY start) AS of_peak
    FROM equities
)
SELECT symbol, fast_closes, slow_closes, count(*) FILTER (enters) AS entries, arg_max(equity, start) AS final_equity,
       min(of_peak) AS trough_ratio, arg_max(price, start) / arg_min(price, start) AS hold_equity
FROM falls
GROUP BY ALL
