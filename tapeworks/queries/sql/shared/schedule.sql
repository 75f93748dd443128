SELECT * FROM (VALUES
    (1, TIMESTAMP '2024-12-30 23:50:00'),
    (2, TIMESTAMP '2024-12-31 23:50:00'),
    (3, TIMESTAMP '2025-01-01 12:10:00'),
    (4, TIMESTAMP '2025-01-01 23:50:00')
) AS schedule(run, as_of)
