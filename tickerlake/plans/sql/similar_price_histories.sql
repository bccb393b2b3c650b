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
  SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret FROM returns),
latest AS (
  SELECT symbol, ret, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS place FROM rets WHERE ret IS NOT NULL),
points AS (
  SELECT symbol, place, (ret - avg(ret) OVER w) / stddev_pop(ret) OVER w AS x
  FROM latest WHERE place <= 60 AND symbol IN
    (SELECT symbol FROM latest WHERE place <= 60 GROUP BY symbol HAVING count(*) = 60 AND min(ret) < max(ret))
  WINDOW w AS (PARTITION BY symbol)),
pairs AS (
  SELECT a.symbol, b.symbol AS neighbour, sqrt(sum((a.x - b.x) ** 2)) AS distance
  FROM points a JOIN points b ON a.place = b.place AND a.symbol <> b.symbol GROUP BY ALL)
SELECT symbol, CAST(rank AS INTEGER) AS rank, neighbour, distance
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY distance, neighbour) AS rank FROM pairs) WHERE rank <= 5
