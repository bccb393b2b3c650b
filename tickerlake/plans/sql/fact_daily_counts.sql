SELECT date, count(*) AS rows, count(DISTINCT symbol) AS symbols, count(DISTINCT stock_id) AS keys, count(*) - count(DISTINCT stock_id) AS doubled FROM fact_stocks_prior GROUP BY date
