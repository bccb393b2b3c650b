WITH stg_company AS (
  SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS company_id, symbol, date, assettype, name, description, exchange, currency, country, sector, industry, marketcapitalization, dividendpershare, analysttargetprice,
    CASE WHEN analystratingstrongbuy = -1 OR analystratingbuy = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongbuy + analystratingbuy END AS analyst_rating_buy, analystratinghold,
    CASE WHEN analystratingstrongsell = -1 OR analystratingsell = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongsell + analystratingsell END AS analyst_rating_sell
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY assettype DESC NULLS LAST, name DESC NULLS LAST, description DESC NULLS LAST, exchange DESC NULLS LAST, currency DESC NULLS LAST, country DESC NULLS LAST, sector DESC NULLS LAST, industry DESC NULLS LAST, marketcapitalization DESC NULLS LAST, dividendpershare DESC NULLS LAST, analysttargetprice DESC NULLS LAST, analystratingstrongbuy DESC NULLS LAST, analystratingbuy DESC NULLS LAST, analystratinghold DESC NULLS LAST, analystratingsell DESC NULLS LAST, analystratingstrongsell DESC NULLS LAST) AS rn FROM company_info_data) WHERE rn = 1),
c AS (
  SELECT symbol, date, lag(date) OVER w AS prev_date, analyst_rating_buy AS buy, analystratinghold AS hold, analyst_rating_sell AS sell,
         lag(analyst_rating_buy) OVER w AS prev_buy, lag(analystratinghold) OVER w AS prev_hold, lag(analyst_rating_sell) OVER w AS prev_sell
  FROM stg_company WHERE date IS NOT NULL WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT * FROM c WHERE prev_date IS NOT NULL AND (buy IS DISTINCT FROM prev_buy OR hold IS DISTINCT FROM prev_hold OR sell IS DISTINCT FROM prev_sell)
