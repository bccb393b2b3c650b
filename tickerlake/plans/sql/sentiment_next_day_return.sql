WITH stg_news AS (
  SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(url AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS news_id, symbol, title, url, time_published, summary, source, overall_sentiment_label, date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, url ORDER BY date DESC NULLS LAST, title DESC NULLS LAST, time_published DESC NULLS LAST, summary DESC NULLS LAST, source DESC NULLS LAST, overall_sentiment_label DESC NULLS LAST) AS rn FROM news_data) WHERE rn = 1),
bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, stock_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adjclose DESC NULLS LAST, unadjustedvolume DESC NULLS LAST, change DESC NULLS LAST, changepercent DESC NULLS LAST, vwap DESC NULLS LAST, label DESC NULLS LAST, changeovertime DESC NULLS LAST) AS rn
    FROM fact_stocks_prior WHERE date IS NOT NULL) WHERE rn = 1),
a AS (SELECT * FROM stg_news WHERE time_published IS NOT NULL),
bf AS (SELECT a.news_id, a.symbol, a.url, a.overall_sentiment_label, a.time_published, b.close AS before_close FROM a ASOF JOIN bars b ON a.symbol = b.symbol AND a.time_published >= b.date),
af AS (SELECT a.symbol, a.url, b.close AS after_close FROM a ASOF JOIN bars b ON a.symbol = b.symbol AND b.date > a.time_published)
SELECT bf.overall_sentiment_label, count(*) AS articles, avg(af.after_close / bf.before_close - 1) AS avg_next_return
FROM bf JOIN af ON bf.symbol = af.symbol AND bf.url IS NOT DISTINCT FROM af.url
WHERE bf.before_close IS NOT NULL AND bf.before_close <> 0 AND af.after_close IS NOT NULL AND af.after_close <> 0
GROUP BY bf.overall_sentiment_label
