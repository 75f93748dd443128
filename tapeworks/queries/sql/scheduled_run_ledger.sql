WITH staged AS (SELECT run_id, event_timestamp FROM @staged_by_runs), marks AS (
    SELECT run_id, started_at, count(event_timestamp) AS staged_rows,
           max(max(event_timestamp)) OVER (ORDER BY started_at, run_id) AS high_water_mark
    FROM @successful_runs LEFT JOIN staged USING (run_id)
    GROUP BY run_id, started_at
)
SELECT run_id, started_at, staged_rows,
       count(event_timestamp) FILTER (mark IS NULL OR event_timestamp > mark) AS appended_rows, high_water_mark
FROM (SELECT *, lag(high_water_mark) OVER (ORDER BY started_at, run_id) AS mark FROM marks)
LEFT JOIN staged USING (run_id)
GROUP BY ALL
