SELECT *, date_diff('second', max_loaded_at, as_of) AS age_seconds,
       CASE WHEN age_seconds <= 1800 THEN 'pass' WHEN age_seconds <= 3600 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT TIMESTAMP '2025-01-02' + to_minutes(unnest([10, 45, 90])) AS as_of,
           date_trunc('second', epoch_ms(max(e_time))) AS max_loaded_at
    FROM raw_trades
)
