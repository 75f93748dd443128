SELECT * FROM @facts
WHERE e_time IS NOT NULL AND price_usd > 0 AND isfinite(price_usd) AND quantity > 0 AND isfinite(quantity)
