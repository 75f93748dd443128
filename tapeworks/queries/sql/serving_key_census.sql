SELECT key, count(*) OVER () AS total_keys FROM serving_snapshot
