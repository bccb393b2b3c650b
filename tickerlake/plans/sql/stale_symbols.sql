WITH cal AS (SELECT DISTINCT date FROM fact_stocks_prior WHERE date IS NOT NULL),
last AS (SELECT symbol, max(date) AS last_date FROM fact_stocks_prior WHERE date IS NOT NULL GROUP BY symbol)
SELECT symbol, last_date, (SELECT count(*) FROM cal WHERE cal.date > last.last_date) AS days_behind FROM last WHERE days_behind >= 5
