SELECT sequence_number, e, e_time, s, t, p, q, b, a, t_time, m, m_ignore, is_corrupt
FROM @messages
WHERE sequence_number IS NOT NULL
