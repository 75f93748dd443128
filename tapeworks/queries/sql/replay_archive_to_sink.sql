SELECT coalesce(CAST(e_time AS VARCHAR), sha256(payload)) AS partition_key, encode(payload) AS data, e_time
FROM @messages
WHERE object_key IS NOT NULL AND message IS NOT NULL
