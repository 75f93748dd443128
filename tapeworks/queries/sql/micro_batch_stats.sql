SELECT row_number() OVER (ORDER BY slot) - 1 AS batch_id, slot AS batch_start, count(*) AS record_count,
       count(tick_time) AS tick_count, count(*) FILTER (is_late) AS late_count,
       count(DISTINCT (symbol, window_start)) FILTER (NOT is_late) AS row_count
FROM (
    SELECT sequence_number, time_bucket(INTERVAL 10 SECOND, make_timestamp(epoch_us(arrival_ts))) AS slot
    FROM stream_records
) LEFT JOIN @replayed_ticks USING (sequence_number)
GROUP BY slot
