WITH staged AS (SELECT * FROM @staged_by_runs), marks AS (
    SELECT started_at, max(max(event_timestamp)) OVER (
               ORDER BY started_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM staged GROUP BY started_at
), first_runs AS (
    SELECT fact, symbol, event_timestamp, min(started_at) AS started_at FROM staged GROUP BY ALL
)
SELECT symbol,
       CASE WHEN started_at IS NULL THEN 'never_staged'
            WHEN mark IS NULL OR event_timestamp > mark THEN 'loaded'
            WHEN event_timestamp = mark THEN 'same_second'
            ELSE 'late' END AS outcome,
       count(*) AS trade_count
FROM first_runs LEFT JOIN marks USING (started_at)
GROUP BY ALL
