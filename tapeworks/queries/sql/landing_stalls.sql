SELECT lag(arrived) OVER (ORDER BY arrived) AS last_landing, arrived AS resumed_at,
       epoch_us(arrived) // 1000 - epoch_us(last_landing) // 1000 AS pause_ms,
       count(*) OVER same_minute AS rows_on_resuming, epoch_ms(min(e_time) OVER same_minute) AS oldest_event
FROM @raw_numbers
WINDOW same_minute AS (PARTITION BY date_trunc('minute', arrived))
QUALIFY pause_ms > 300000
