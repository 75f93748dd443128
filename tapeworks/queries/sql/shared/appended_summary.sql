WITH facts AS (SELECT * FROM @appended_facts), marks AS (
    SELECT schedule.run AS summary_run, count(facts.run) AS summarised, max(trade_hour) AS newest_hour
    FROM @schedule AS schedule LEFT JOIN facts ON facts.run < schedule.run
    GROUP BY ALL
)
SELECT symbol, trade_hour, count(*) AS trade_count, sum(quantity) AS total_quantity,
       sum(trade_value_usd) AS total_volume_usd, avg(price_usd) AS avg_price_usd,
       min(price_usd) AS low_price_usd, max(price_usd) AS high_price_usd
FROM facts JOIN marks ON run <= summary_run
WHERE summarised = 0 OR event_timestamp > coalesce(newest_hour, TIMESTAMP '-infinity')
GROUP BY summary_run, symbol, trade_hour
