SELECT alarm_name, resource, period_start, value,
       if(if(comparison = 'above', value > threshold, value < threshold), 'ALARM', 'OK') AS state
FROM (
    SELECT alarm_name, samples.resource, comparison, threshold,
           time_bucket(to_seconds(period_seconds), ts, TIMESTAMP '1970-01-01') AS period_start,
           CASE any_value(statistic) WHEN 'min' THEN min(value) WHEN 'max' THEN max(value) WHEN 'sum' THEN sum(value)
                                     WHEN 'avg' THEN avg(value) ELSE count(*) END AS value
    FROM @samples AS samples JOIN alarm_rules AS rules
        ON samples.metric = rules.metric AND samples.resource = coalesce(rules.resource, samples.resource)
    WHERE statistic IN ('min', 'max', 'sum', 'avg', 'count') AND comparison IN ('above', 'below') AND period_seconds >= 1
    GROUP BY ALL
)
