SELECT symbol, count(*) AS return_count,
       if(count(DISTINCT market) > 1, regr_slope(log_return, market), NULL) AS beta,
       if(count(DISTINCT market) > 1 AND count(DISTINCT log_return) > 1, corr(log_return, market) ** 2, NULL) AS r_squared
FROM (SELECT *, median(log_return) OVER (PARTITION BY trade_hour) AS market FROM @hourly_returns)
GROUP BY symbol
HAVING return_count >= 10
