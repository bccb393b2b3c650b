WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, stock_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adjclose DESC NULLS LAST, unadjustedvolume DESC NULLS LAST, change DESC NULLS LAST, changepercent DESC NULLS LAST, vwap DESC NULLS LAST, label DESC NULLS LAST, changeovertime DESC NULLS LAST) AS rn
    FROM fact_stocks_prior WHERE date IS NOT NULL) WHERE rn = 1),
pk AS (
  SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM bars WHERE close IS NOT NULL),
dd AS (SELECT *, close / peak - 1 AS drawdown FROM pk),
worst AS (
  SELECT symbol, min(drawdown) AS max_drawdown FROM dd GROUP BY symbol),
trough AS (
  SELECT dd.symbol, w.max_drawdown, min(dd.date) AS trough_date FROM dd JOIN worst w ON dd.symbol = w.symbol AND dd.drawdown = w.max_drawdown GROUP BY dd.symbol, w.max_drawdown)
SELECT t.symbol, t.max_drawdown,
       (SELECT min(p.date) FROM pk p WHERE p.symbol = t.symbol AND p.date <= t.trough_date
          AND p.close = (SELECT q.peak FROM pk q WHERE q.symbol = t.symbol AND q.date = t.trough_date)) AS peak_date,
       t.trough_date
FROM trough t
