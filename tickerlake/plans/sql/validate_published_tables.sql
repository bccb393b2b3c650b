WITH company AS (WITH stg_company AS (
  SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS company_id, symbol, date, assettype, name, description, exchange, currency, country, sector, industry, marketcapitalization, dividendpershare, analysttargetprice,
    CASE WHEN analystratingstrongbuy = -1 OR analystratingbuy = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongbuy + analystratingbuy END AS analyst_rating_buy, analystratinghold,
    CASE WHEN analystratingstrongsell = -1 OR analystratingsell = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongsell + analystratingsell END AS analyst_rating_sell
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY assettype DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, exchange DESC NULLS LAST, currency DESC NULLS LAST, country DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, marketcapitalization DESC NULLS LAST, dividendpershare DESC NULLS LAST, analysttargetprice DESC NULLS LAST, analystratingstrongbuy DESC NULLS LAST, analystratingbuy DESC NULLS LAST, analystratinghold DESC NULLS LAST, analystratingsell DESC NULLS LAST, analystratingstrongsell DESC NULLS LAST) AS rn FROM company_info_data) WHERE rn = 1)
SELECT * FROM stg_company),
news AS (WITH stg_news AS (
  SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(url AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS news_id, symbol, title, url, time_published, summary, source, overall_sentiment_label, date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, url ORDER BY date DESC NULLS LAST, title DESC NULLS LAST, time_published DESC NULLS LAST, summary DESC NULLS LAST, source DESC NULLS LAST, overall_sentiment_label DESC NULLS LAST) AS rn FROM news_data) WHERE rn = 1)
SELECT * FROM stg_news),
f AS (SELECT *, count(*) OVER (PARTITION BY stock_id) AS copies, md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS right_key FROM fact_stocks_prior),
c AS (SELECT *, count(*) OVER (PARTITION BY company_id) AS copies FROM company),
n AS (SELECT *, count(*) OVER (PARTITION BY news_id) AS copies FROM news),
known AS (SELECT DISTINCT symbol FROM company)
SELECT 'fact_stocks' AS table_name, 'unique_key' AS test, count(*) AS rows, count(*) FILTER (copies > 1) AS failing FROM f
UNION ALL SELECT 'fact_stocks', 'date_filled', count(*), count(*) FILTER (date IS NULL) FROM f
UNION ALL SELECT 'fact_stocks', 'key_matches', count(*), count(*) FILTER (stock_id IS DISTINCT FROM right_key) FROM f
UNION ALL SELECT 'fact_stocks', 'known_company', count(*), count(*) FILTER (known.symbol IS NULL) FROM f LEFT JOIN known ON known.symbol = f.symbol
UNION ALL SELECT 'dim_company', 'unique_key', count(*), count(*) FILTER (copies > 1) FROM c
UNION ALL SELECT 'dim_company', 'date_filled', count(*), count(*) FILTER (date IS NULL) FROM c
UNION ALL SELECT 'dim_news', 'unique_key', count(*), count(*) FILTER (copies > 1) FROM n
UNION ALL SELECT 'dim_news', 'date_filled', count(*), count(*) FILTER (date IS NULL) FROM n
UNION ALL SELECT 'dim_news', 'known_company', count(*), count(*) FILTER (known.symbol IS NULL) FROM n LEFT JOIN known ON known.symbol = n.symbol
