WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, stock_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adjclose DESC NULLS LAST, unadjustedvolume DESC NULLS LAST, change DESC NULLS LAST, changepercent DESC NULLS LAST, vwap DESC NULLS LAST, label DESC NULLS LAST, changeovertime DESC NULLS LAST) AS rn
    FROM fact_stocks_prior WHERE date IS NOT NULL) WHERE rn = 1),
closes AS (SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, last(close ORDER BY date) AS close FROM bars GROUP BY ALL),
part AS (
  SELECT m.symbol, m.month, m.close / e.close - 1 AS signal, n.close / m.close - 1 AS next_return
  FROM closes m JOIN closes e ON e.symbol = m.symbol AND e.month = m.month - INTERVAL 3 MONTH
  JOIN closes n ON n.symbol = m.symbol AND n.month = m.month + INTERVAL 1 MONTH
  WHERE m.close > 0 AND e.close > 0 AND n.close > 0),
placed AS (
  SELECT *, CAST(5 * (row_number() OVER (PARTITION BY month ORDER BY signal, symbol) - 1) // count(*) OVER (PARTITION BY month) + 1 AS INT) AS bucket FROM part),
grouped AS (SELECT month, bucket, count(*) AS symbols, avg(signal) AS avg_signal, avg(next_return) AS avg_next_return FROM placed GROUP BY ALL)
SELECT *, product(1 + avg_next_return) OVER (PARTITION BY bucket ORDER BY month) AS growth FROM grouped
