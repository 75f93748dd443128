SELECT symbol, trade_hour, trade_id, e_time, price_usd, quantile_disc(price_usd, 0.5) OVER peers AS median_price
FROM (SELECT *, date_trunc('hour', event_timestamp) AS trade_hour FROM @raw_numbers)
WHERE s IS NOT NULL AND e_time IS NOT NULL AND isfinite(price_usd)
WINDOW peers AS (PARTITION BY symbol, trade_hour)
QUALIFY count(*) OVER peers >= 5 AND median_price > 0
    AND (price_usd > 2 * median_price OR price_usd < median_price / 2)
