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
core AS (SELECT DISTINCT symbol FROM watchlist WHERE list_name = 'core' AND symbol IS NOT NULL AND symbol IN (SELECT symbol FROM rets)),
pairs AS (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b FROM core a JOIN core b ON a.symbol < b.symbol),
joined AS (
  SELECT p.symbol_a, p.symbol_b, x.ret AS x, y.ret AS y FROM pairs p
  JOIN rets x ON x.symbol = p.symbol_a JOIN rets y ON y.symbol = p.symbol_b AND y.date = x.date
  WHERE x.ret IS NOT NULL AND y.ret IS NOT NULL),
stats AS (
  SELECT symbol_a, symbol_b, count(*) AS n, covar_pop(x, y) AS cv, var_pop(x) AS vx, var_pop(y) AS vy FROM joined GROUP BY symbol_a, symbol_b)
SELECT p.symbol_a, p.symbol_b, coalesce(s.n, 0) AS n_days,
       CASE WHEN s.n >= 20 AND s.vx > 0 AND s.vy > 0 THEN s.cv / sqrt(s.vx * s.vy) END AS corr
FROM pairs p LEFT JOIN stats s ON p.symbol_a = s.symbol_a AND p.symbol_b = s.symbol_b
