WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, stock_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adjclose DESC NULLS LAST, unadjustedvolume DESC NULLS LAST, change DESC NULLS LAST, changepercent DESC NULLS LAST, vwap DESC NULLS LAST, label DESC NULLS LAST, changeovertime DESC NULLS LAST) AS rn
    FROM fact_stocks_prior WHERE date IS NOT NULL) WHERE rn = 1),
company AS (WITH stg_company AS (
  SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS company_id, symbol, date, assettype, name, description, exchange, currency, country, sector, industry, marketcapitalization, dividendpershare, analysttargetprice,
    CASE WHEN analystratingstrongbuy = -1 OR analystratingbuy = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongbuy + analystratingbuy END AS analyst_rating_buy, analystratinghold,
    CASE WHEN analystratingstrongsell = -1 OR analystratingsell = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongsell + analystratingsell END AS analyst_rating_sell
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY assettype DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, exchange DESC NULLS LAST, currency DESC NULLS LAST, country DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, marketcapitalization DESC NULLS LAST, dividendpershare DESC NULLS LAST, analysttargetprice DESC NULLS LAST, analystratingstrongbuy DESC NULLS LAST, analystratingbuy DESC NULLS LAST, analystratinghold DESC NULLS LAST, analystratingsell DESC NULLS LAST, analystratingstrongsell DESC NULLS LAST) AS rn FROM company_info_data) WHERE rn = 1)
SELECT * FROM stg_company),
news AS (WITH stg_news AS (
  SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(url AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS news_id, symbol, title, url, time_published, summary, source, overall_sentiment_label, date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, url ORDER BY date DESC NULLS LAST, title DESC NULLS LAST, time_published DESC NULLS LAST, summary DESC NULLS LAST, source DESC NULLS LAST, overall_sentiment_label DESC NULLS LAST) AS rn FROM news_data) WHERE rn = 1)
SELECT * FROM stg_news),
days AS (
  SELECT symbol, date, close, volume, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)),
counted AS (
  SELECT d.symbol, d.date, count(*) AS articles, count(*) FILTER (overall_sentiment_label IN ('Bullish', 'Somewhat-Bullish')) AS positive,
         count(*) FILTER (overall_sentiment_label IN ('Bearish', 'Somewhat-Bearish')) AS negative
  FROM days d JOIN news n ON n.symbol = d.symbol AND n.time_published <= d.date AND (d.prev_date IS NULL OR n.time_published > d.prev_date)
  GROUP BY ALL)
SELECT d.symbol, d.date, d.close, d.volume, CASE WHEN d.prev_close <> 0 THEN d.close / d.prev_close - 1 END AS ret, c.name, c.sector, c.industry,
       coalesce(n.articles, 0) AS articles, coalesce(n.positive, 0) AS positive, coalesce(n.negative, 0) AS negative
FROM days d ASOF LEFT JOIN (SELECT * FROM company WHERE date IS NOT NULL) c ON c.symbol = d.symbol AND c.date <= d.date
LEFT JOIN counted n ON n.symbol = d.symbol AND n.date = d.date
