SELECT key, value,
       try_strptime(json_extract_string(fields, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS window_end,
       CASE WHEN json_type(fields, '$.avg_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(fields, '$.avg_price') AS DOUBLE) END AS avg_price,
       CASE WHEN json_type(fields, '$.batch_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(fields, '$.batch_id') AS BIGINT) END AS batch_id,
       make_timestamp(epoch_us(try_cast(json_extract_string(fields, '$.updated_at') AS TIMESTAMPTZ))) AS updated_at
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS fields FROM serving_snapshot)
