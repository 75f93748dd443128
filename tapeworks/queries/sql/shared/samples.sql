SELECT metric, resource, make_timestamp(epoch_us(ts)) AS ts, value
FROM health_metrics
WHERE resource IS NOT NULL AND isfinite(value)
