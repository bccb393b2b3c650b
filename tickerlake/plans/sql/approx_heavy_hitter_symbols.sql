SELECT symbol, count(*) AS rows_est FROM news_data GROUP BY symbol HAVING count(*) >= 0.01 * (SELECT count(*) FROM news_data)
