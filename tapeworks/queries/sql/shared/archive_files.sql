SELECT *, regexp_full_match(object_key, 'raw/trades/year=\d{4}/month=\d\d/day=\d\d/hour=\d\d/[^/]+') AS is_trade_file,
       unnest(regexp_extract(object_key, 'year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)',
                             ['year', 'month', 'day', 'hour']))
FROM archive_objects
