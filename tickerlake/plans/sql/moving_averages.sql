WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, stock_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adjclose DESC NULLS LAST, unadjustedvolume DESC NULLS LAST, change DESC NULLS LAST, changepercent DESC NULLS LAST, vwap DESC NULLS LAST, label DESC NULLS LAST, changeovertime DESC NULLS LAST) AS rn
    FROM fact_stocks_prior WHERE date IS NOT NULL) WHERE rn = 1)
SELECT symbol, date, close,
       CASE WHEN count(*) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50 AND count(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
            THEN avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
       CASE WHEN count(*) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200 AND count(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200
            THEN avg(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS sma_200
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)
