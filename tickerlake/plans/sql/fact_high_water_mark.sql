SELECT max(date) AS mark, count(*) AS rows FROM fact_stocks_prior
