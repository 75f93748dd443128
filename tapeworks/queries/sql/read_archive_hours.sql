SELECT e, e_time, s, t, p, q, b, a, t_time, m, m_ignore, year, month, day, hour
FROM @messages
WHERE is_trade_file AND concat_ws('-', year, month, day, hour) BETWEEN '2024-12-31-18' AND '2025-01-01-05'
