SELECT concat_ws('-', year, month, day) AS landing_day,
       CASE WHEN s IS NULL THEN 'missing_symbol'
            WHEN (p IS NOT NULL AND price_usd IS NULL) OR (q IS NOT NULL AND quantity IS NULL) THEN 'bad_number'
            WHEN t IS NULL THEN 'missing_id'
            WHEN e_time IS NULL THEN 'missing_time' END AS error_type,
       count(*) AS row_count, count(DISTINCT (e, e_time, s, t, p, q, b, a, t_time, m, m_ignore)) AS distinct_payloads,
       min(arrived) AS first_arrival, max(arrived) AS last_arrival
FROM @raw_numbers
WHERE error_type IS NOT NULL
GROUP BY ALL
