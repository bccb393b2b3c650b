WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, stock_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adjclose DESC NULLS LAST, unadjustedvolume DESC NULLS LAST, change DESC NULLS LAST, changepercent DESC NULLS LAST, vwap DESC NULLS LAST, label DESC NULLS LAST, changeovertime DESC NULLS LAST) AS rn
    FROM fact_stocks_prior WHERE date IS NOT NULL) WHERE rn = 1),
closes AS (
  SELECT symbol, date, close, row_number() OVER w AS n, coalesce(close < lag(close) OVER w, false) AS falls
  FROM bars WHERE close IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY date)),
runs AS (
  SELECT symbol, falls, min(n) - 1 AS start_n, max(n) AS low_n
  FROM (SELECT *, sum(CASE WHEN falls THEN 0 ELSE 1 END) OVER (PARTITION BY symbol ORDER BY n) AS run FROM closes)
  WHERE falls GROUP BY symbol, run, falls HAVING count(*) >= 3),
ends AS (
  SELECT r.symbol, r.start_n, r.low_n, s.date AS start_date, s.close AS start_close, min(c.n) AS end_n
  FROM runs r JOIN closes s ON s.symbol = r.symbol AND s.n = r.start_n
  JOIN closes c ON c.symbol = r.symbol AND c.n > r.low_n AND c.close > s.close
  GROUP BY ALL)
SELECT e.symbol, start_date, start_close, l.date AS low_date, l.close AS low_close, low_n - start_n AS falls,
  h.date AS recovery_date, h.close AS recovery_close, end_n - low_n AS bars_to_recover
FROM ends e JOIN closes l ON l.symbol = e.symbol AND l.n = e.low_n JOIN closes h ON h.symbol = e.symbol AND h.n = e.end_n
