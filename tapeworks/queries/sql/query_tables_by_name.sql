WITH facts AS (
    SELECT *, CAST(event_timestamp AS DATE) AS event_date FROM @message_facts WHERE is_trade_file
), newest AS (
    SELECT max(concat_ws('-', year, month, day)) AS folder_date FROM @archive_files WHERE is_trade_file
), named (table_name, data_date, symbol) AS (
    SELECT 'raw', try_cast(concat_ws('-', year, month, day) AS DATE), s FROM @messages WHERE is_trade_file
    UNION ALL
    SELECT 'staging', CAST(folder_date AS DATE), s FROM facts JOIN newest ON folder_date = concat_ws('-', year, month, day)
    UNION ALL
    SELECT 'facts', event_date, s FROM facts
    UNION ALL
    SELECT 'summary', event_date, s FROM facts GROUP BY event_date, s, trade_hour
)
SELECT table_name, data_date, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM named
GROUP BY ALL
