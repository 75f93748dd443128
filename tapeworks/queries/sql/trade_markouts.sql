WITH used AS (
    SELECT * FROM @facts
    WHERE t_time IS NOT NULL AND price_usd > 0 AND isfinite(price_usd) AND quantity > 0 AND isfinite(quantity)
), prices AS (
    SELECT symbol, t_time AS moment, last(price_usd ORDER BY t NULLS FIRST, price_usd) AS later FROM used GROUP BY ALL
), questions AS (
    SELECT *, t_time + 1000 * horizon_seconds AS moment
    FROM (SELECT *, unnest([10, 60, 300]) AS horizon_seconds FROM used WHERE m IS NOT NULL)
)
SELECT symbol, CAST(epoch_ms(t_time) AS DATE) AS trade_date, trade_side, horizon_seconds, count(*) AS trade_count,
       sum(trade_value_usd) AS volume_usd, sum(later * quantity) / sum(trade_value_usd) AS markout_ratio
FROM questions ASOF JOIN prices USING (symbol, moment)
GROUP BY ALL
