SELECT strftime(arrived, '%Y') AS year, strftime(arrived, '%m') AS month,
       strftime(arrived, '%d') AS day, strftime(arrived, '%H') AS hour,
       count(*) AS record_count,
       count(DISTINCT translate(decode(data), chr(13) || chr(10), '  ')) AS distinct_payloads,
       CAST(sum(octet_length(data)) AS BIGINT) AS payload_bytes
FROM (SELECT data, make_timestamp(epoch_us(arrival_ts)) AS arrived FROM stream_records)
GROUP BY ALL
