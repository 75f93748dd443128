SELECT *, date_diff('second', max_loaded_at, started_at) AS age_seconds,
       CASE WHEN age_seconds <= 1800 THEN 'pass' WHEN age_seconds <= 3600 THEN 'warn' ELSE 'error' END AS freshness
FROM (
    SELECT run_id, make_timestamp(epoch_us(started_at)) AS started_at,
           date_trunc('second', epoch_ms(max(e_time))) AS max_loaded_at
    FROM refresh_runs LEFT JOIN raw_trades ON arrival_ts < started_at
    GROUP BY ALL
)
