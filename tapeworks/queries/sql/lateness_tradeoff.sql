WITH ticks AS (
    SELECT window_end, watermark + INTERVAL 10 SECOND AS newest_before,
           CAST(unnest([0, 10, 30, 60, 300, 3600, 86400]) AS BIGINT) AS allowance_seconds
    FROM @replayed_ticks
)
SELECT allowance_seconds, count(*) AS tick_count,
       count(*) FILTER (window_end <= newest_before - to_seconds(allowance_seconds)) AS late_count,
       late_count / tick_count AS late_share
FROM ticks
GROUP BY allowance_seconds
