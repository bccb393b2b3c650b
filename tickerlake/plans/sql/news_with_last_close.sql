WITH stg_news AS (
  SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(url AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS news_id, symbol, title, url, time_published, summary, source, overall_sentiment_label, date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, url ORDER BY date DESC NULLS LAST, title DESC NULLS LAST, time_published DESC NULLS LAST, summary DESC NULLS LAST, source DESC NULLS LAST, overall_sentiment_label DESC NULLS LAST) AS rn FROM news_data) WHERE rn = 1),
bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, stock_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adjclose DESC NULLS LAST, unadjustedvolume DESC NULLS LAST, change DESC NULLS LAST, changepercent DESC NULLS LAST, vwap DESC NULLS LAST, label DESC NULLS LAST, changeovertime DESC NULLS LAST) AS rn
    FROM fact_stocks_prior WHERE date IS NOT NULL) WHERE rn = 1)
SELECT n.news_id, n.symbol, n.url, n.time_published, b.date AS bar_date, b.close
FROM stg_news n ASOF LEFT JOIN bars b ON n.symbol = b.symbol AND n.time_published >= b.date
