WITH minutes AS (
    SELECT date_trunc('minute', arrived) AS ts, count(*) AS records,
           count(*) FILTER (NOT is_corrupt AND (p IS NULL OR price_usd IS NOT NULL)
                                           AND (q IS NULL OR quantity IS NOT NULL)) AS valid,
           100 * avg((epoch_us(arrived) // 1000 - e_time > 60000)::INT) AS late,
           max(epoch_us(arrived) // 1000 - e_time) AS longest
    FROM @messages WHERE sequence_number IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
    SELECT unnest(['incoming_records', 'valid_payload_pct', 'late_event_pct', 'max_event_lag_ms']) AS metric,
           'record-stream' AS resource, ts, unnest([records, 100 * valid / records, late, longest]) AS value
    FROM minutes
)
WHERE value IS NOT NULL
