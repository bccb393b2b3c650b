WITH stg_company AS (
  SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS company_id, symbol, date, assettype, name, description, exchange, currency, country, sector, industry, marketcapitalization, dividendpershare, analysttargetprice,
    CASE WHEN analystratingstrongbuy = -1 OR analystratingbuy = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongbuy + analystratingbuy END AS analyst_rating_buy, analystratinghold,
    CASE WHEN analystratingstrongsell = -1 OR analystratingsell = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongsell + analystratingsell END AS analyst_rating_sell
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY assettype DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, exchange DESC NULLS LAST, currency DESC NULLS LAST, country DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, marketcapitalization DESC NULLS LAST, dividendpershare DESC NULLS LAST, analysttargetprice DESC NULLS LAST, analystratingstrongbuy DESC NULLS LAST, analystratingbuy DESC NULLS LAST, analystratinghold DESC NULLS LAST, analystratingsell DESC NULLS LAST, analystratingstrongsell DESC NULLS LAST) AS rn FROM company_info_data) WHERE rn = 1),
s AS (
  SELECT symbol, date, assettype, name, description, exchange, currency, country, sector, industry,
         CASE WHEN lag(date) OVER w IS NULL THEN 1 WHEN assettype IS DISTINCT FROM lag(assettype) OVER w OR name IS DISTINCT FROM lag(name) OVER w OR description IS DISTINCT FROM lag(description) OVER w OR exchange IS DISTINCT FROM lag(exchange) OVER w OR currency IS DISTINCT FROM lag(currency) OVER w OR country IS DISTINCT FROM lag(country) OVER w OR sector IS DISTINCT FROM lag(sector) OVER w OR industry IS DISTINCT FROM lag(industry) OVER w THEN 1 ELSE 0 END AS start
  FROM stg_company WHERE date IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY date)),
v AS (SELECT *, sum(start) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM s),
g AS (SELECT symbol, version, min(date) AS valid_from, count(*) AS snapshots, arg_min_null(assettype, date) AS assettype, arg_min_null(name, date) AS name, arg_min_null(description, date) AS description, arg_min_null(exchange, date) AS exchange, arg_min_null(currency, date) AS currency, arg_min_null(country, date) AS country, arg_min_null(sector, date) AS sector, arg_min_null(industry, date) AS industry FROM v GROUP BY symbol, version)
SELECT symbol, valid_from, lead(valid_from) OVER (PARTITION BY symbol ORDER BY version) AS valid_to, snapshots, assettype, name, description, exchange, currency, country, sector, industry FROM g
