WITH cal AS (SELECT date FROM fact_stocks_prior WHERE date IS NOT NULL UNION SELECT date FROM historical_data WHERE date IS NOT NULL UNION SELECT date FROM daily_data WHERE date IS NOT NULL),
span AS (SELECT symbol, min(date) AS lo, max(date) AS hi FROM fact_stocks_prior WHERE date IS NOT NULL GROUP BY symbol)
SELECT s.symbol, c.date FROM span s JOIN cal c ON c.date > s.lo AND c.date < s.hi
WHERE NOT EXISTS (SELECT 1 FROM fact_stocks_prior f WHERE f.symbol = s.symbol AND f.date = c.date)
