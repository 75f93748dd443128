-- The facts after the four append runs, each with the run that loaded it.
WITH staged AS (
    SELECT * FROM @facts JOIN @schedule
        ON arrived < as_of AND concat_ws('-', year, month, day) = strftime(as_of, '%Y-%m-%d')
), marks AS (
    SELECT schedule.run, count(staged.run) AS stored, max(event_timestamp) AS mark
    FROM @schedule AS schedule LEFT JOIN staged ON staged.run < schedule.run
    GROUP BY ALL
)
SELECT * FROM staged JOIN marks USING (run)
WHERE stored = 0 OR event_timestamp > coalesce(mark, TIMESTAMP '-infinity')
