SELECT *, coalesce(window_end <= watermark, false) AS is_late
FROM (
    SELECT *, max(tick_time) OVER (
                  ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
              ) - INTERVAL 10 SECOND AS watermark
    FROM @stream_ticks
)
