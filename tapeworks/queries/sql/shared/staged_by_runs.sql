-- Each timed fact, numbered, with the start of every successful run that stages it, or with none.
SELECT fact, symbol, event_timestamp, run_id, started_at
FROM (SELECT *, row_number() OVER () AS fact FROM @facts WHERE e_time IS NOT NULL)
LEFT JOIN @successful_runs
    ON arrived < started_at AND concat_ws('-', year, month, day) = strftime(started_at, '%Y-%m-%d')
