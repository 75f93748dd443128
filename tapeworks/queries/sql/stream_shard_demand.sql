WITH records AS (
    SELECT date_trunc('second', make_timestamp(epoch_us(arrival_ts))) AS arrived, partition_key,
           octet_length(data) AS size
    FROM stream_records
), loads AS (
    SELECT *, count(*) OVER (PARTITION BY arrived) AS per_second, sum(size) OVER (PARTITION BY arrived) AS bytes,
           count(*) OVER (PARTITION BY arrived, partition_key) AS per_key
    FROM records
)
SELECT date_trunc('hour', arrived) AS arrival_hour, count(*) AS record_count, CAST(sum(size) AS BIGINT) AS payload_bytes,
       max(per_second) AS peak_records, CAST(max(bytes) AS BIGINT) AS peak_bytes, max(per_key) AS peak_key_records,
       CAST(ceil(greatest(peak_records / 1000, peak_bytes / 1048576)) AS BIGINT) AS shards_needed
FROM loads
GROUP BY arrival_hour
