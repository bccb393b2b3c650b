WITH bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, stock_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adjclose DESC NULLS LAST, unadjustedvolume DESC NULLS LAST, change DESC NULLS LAST, changepercent DESC NULLS LAST, vwap DESC NULLS LAST, label DESC NULLS LAST, changeovertime DESC NULLS LAST) AS rn
    FROM fact_stocks_prior WHERE date IS NOT NULL) WHERE rn = 1),
stg_company AS (
  SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS company_id, symbol, date, assettype, name, description, exchange, currency, country, sector, industry, marketcapitalization, dividendpershare, analysttargetprice,
    CASE WHEN analystratingstrongbuy = -1 OR analystratingbuy = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongbuy + analystratingbuy END AS analyst_rating_buy, analystratinghold,
    CASE WHEN analystratingstrongsell = -1 OR analystratingsell = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongsell + analystratingsell END AS analyst_rating_sell
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY assettype DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, exchange DESC NULLS LAST, currency DESC NULLS LAST, country DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, marketcapitalization DESC NULLS LAST, dividendpershare DESC NULLS LAST, analysttargetprice DESC NULLS LAST, analystratingstrongbuy DESC NULLS LAST, analystratingbuy DESC NULLS LAST, analystratinghold DESC NULLS LAST, analystratingsell DESC NULLS LAST, analystratingstrongsell DESC NULLS LAST) AS rn FROM company_info_data) WHERE rn = 1),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM stg_company WHERE date IS NOT NULL) WHERE rn = 1),
states AS (
  SELECT symbol, date, close < max(close) OVER w AS below, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
  FROM bars WHERE close IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY date)),
days AS (
  SELECT s.symbol, sector, below, CAST(unnest(range(s.date, coalesce(next_date, s.date + 1), INTERVAL 1 DAY)) AS DATE) AS day
  FROM states s JOIN latest l ON l.symbol = s.symbol WHERE sector IS NOT NULL),
counted AS (SELECT sector, day, count(*) FILTER (below) AS n FROM days GROUP BY ALL),
most AS (SELECT sector, max(n) AS most_below FROM counted GROUP BY sector)
SELECT m.sector, (SELECT count(DISTINCT symbol) FROM days d WHERE d.sector = m.sector) AS symbols, most_below,
  min(day) FILTER (most_below > 0) AS first_day, count(*) FILTER (most_below > 0) AS days
FROM most m JOIN counted c ON c.sector = m.sector AND c.n = m.most_below GROUP BY m.sector, most_below
