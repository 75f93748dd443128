SELECT sequence_number, symbol, tick_time, watermark, date_diff('second', tick_time, watermark) AS seconds_behind
FROM @replayed_ticks
WHERE is_late
