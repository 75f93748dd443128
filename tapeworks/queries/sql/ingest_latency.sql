WITH delays AS (
    SELECT date_trunc('hour', arrived) AS arrival_hour, epoch_us(arrived) // 1000 - e_time AS latency
    FROM @raw_numbers WHERE e_time IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY arrival_hour ORDER BY latency) AS covered,
           count(*) OVER (PARTITION BY arrival_hour) AS total
    FROM delays
)
SELECT arrival_hour, count(*) AS row_count, min(latency) AS min_ms,
       min(latency) FILTER (covered * 100 >= total * 50) AS p50_ms,
       min(latency) FILTER (covered * 100 >= total * 95) AS p95_ms,
       min(latency) FILTER (covered * 100 >= total * 99) AS p99_ms,
       max(latency) AS max_ms, count(*) FILTER (latency > 60000) AS over_minute
FROM ranked
GROUP BY ALL
