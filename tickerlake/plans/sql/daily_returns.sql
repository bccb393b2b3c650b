WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, stock_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adjclose DESC NULLS LAST, unadjustedvolume DESC NULLS LAST, change DESC NULLS LAST, changepercent DESC NULLS LAST, vwap DESC NULLS LAST, label DESC NULLS LAST, changeovertime DESC NULLS LAST) AS rn
    FROM fact_stocks_prior WHERE date IS NOT NULL) WHERE rn = 1),
returns AS (
  SELECT * FROM (
    SELECT symbol, date, close, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date))
  WHERE prev_date IS NOT NULL),
rets AS (
  SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret FROM returns)
SELECT symbol, date, close, prev_date, prev_close, ret FROM rets
