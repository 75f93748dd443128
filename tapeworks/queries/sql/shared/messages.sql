-- Every stream record (with a sequence_number) and archived piece (with an object_key), decoded.
WITH payloads AS (
    SELECT sequence_number, data, make_timestamp(epoch_us(arrival_ts)) AS arrived, decode(data) AS payload
    FROM stream_records
    UNION ALL BY NAME
    SELECT * FROM @archive_pieces
), objects AS (
    -- The message is the shortest prefix that ends in a closing brace and is valid JSON.
    SELECT *, CASE WHEN regexp_matches(payload, '^\s*\{') THEN list_filter(
               list_transform(range(1, len(parts)), lambda n: array_to_string(parts[1:n], '}') || '}'),
               lambda prefix: json_valid(prefix))[1] END AS message
    FROM (SELECT *, string_split(payload, '}') AS parts FROM payloads)
), fields AS (
    SELECT * EXCLUDE (parts),
           json_extract_string(message, ['$.e', '$.s', '$.p', '$.q']) AS texts,
           CAST(json_extract(message, ['$.E', '$.t', '$.b', '$.a', '$.T']) AS VARCHAR[]) AS written_integers,
           CAST(json_extract(message, ['$.m', '$.M']) AS VARCHAR[]) AS written_flags
    FROM objects
), typed AS (
    SELECT *,
           list_transform(written_integers,
                          lambda x: CASE WHEN regexp_full_match(x, '-?\d+') THEN try_cast(x AS BIGINT) END) AS integers,
           list_transform(written_flags, lambda x: CASE x WHEN 'true' THEN true WHEN 'false' THEN false END) AS flags,
           len(list_filter(written_integers || written_flags, lambda x: x <> 'null')) AS written
    FROM fields
), named AS (
    SELECT *, texts[1] AS e, texts[2] AS s, texts[3] AS p, texts[4] AS q,
           integers[1] AS e_time, integers[2] AS t, integers[3] AS b, integers[4] AS a, integers[5] AS t_time,
           flags[1] AS m, flags[2] AS m_ignore,
           CASE WHEN message IS NULL THEN regexp_matches(payload, '\S')
                ELSE written > list_count(integers) + list_count(flags) END AS is_corrupt
    FROM typed
)
SELECT *, s AS symbol, t AS trade_id,
       CASE WHEN regexp_full_match(p, @numeric_pattern) THEN try_cast(trim(p) AS DOUBLE) END AS price_usd,
       CASE WHEN regexp_full_match(q, @numeric_pattern) THEN try_cast(trim(q) AS DOUBLE) END AS quantity,
       date_trunc('second', epoch_ms(e_time)) AS event_timestamp
FROM named
