WITH periods AS (
    SELECT 'lag' AS alarm, resource, date_trunc('minute', ts) AS period_start, max(value) AS value
    FROM @samples WHERE metric = 'consumer_lag_ms' GROUP BY ALL
    UNION ALL
    SELECT 'delivery', resource, time_bucket(INTERVAL 5 MINUTE, ts), avg(value)
    FROM @samples WHERE metric = 'delivery_success_pct' GROUP BY ALL
    UNION ALL
    SELECT if(metric = 'failed_tasks', 'task_failure', 'run_failure'), resource,
           time_bucket(INTERVAL 5 MINUTE, ts), sum(value)
    FROM @samples WHERE metric IN ('failed_tasks', 'failed_runs') GROUP BY ALL
)
SELECT *, if(CASE alarm WHEN 'lag' THEN value > 60000 WHEN 'delivery' THEN value < 100 ELSE value > 0 END,
             'ALARM', 'OK') AS state
FROM periods
