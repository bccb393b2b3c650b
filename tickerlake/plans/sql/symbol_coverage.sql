SELECT feed, symbol, count(*) AS rows, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date FROM (
  SELECT 'historical' AS feed, symbol, date FROM historical_data UNION ALL SELECT 'daily', symbol, date FROM daily_data UNION ALL SELECT 'fact', symbol, date FROM fact_stocks_prior)
GROUP BY feed, symbol
