WITH h AS (SELECT symbol, date, count(*) AS hist_rows, min(close) AS hist_close_min, max(close) AS hist_close_max FROM historical_data WHERE date IS NOT NULL GROUP BY symbol, date),
d AS (SELECT symbol, date, count(*) AS daily_rows, min(close) AS daily_close_min, max(close) AS daily_close_max FROM daily_data WHERE date IS NOT NULL GROUP BY symbol, date)
SELECT h.symbol, h.date, hist_rows, daily_rows, hist_close_min, hist_close_max, daily_close_min, daily_close_max,
       CASE WHEN hist_close_min IS NULL OR daily_close_min IS NULL THEN NULL ELSE hist_close_min = hist_close_max AND hist_close_max = daily_close_min AND daily_close_min = daily_close_max END AS agree
FROM h JOIN d ON h.symbol = d.symbol AND h.date = d.date
