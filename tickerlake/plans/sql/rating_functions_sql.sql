SELECT symbol, date, CASE WHEN analystratingstrongbuy = -1 OR analystratingbuy = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongbuy + analystratingbuy END AS analyst_rating_buy,
       CASE WHEN analystratingstrongsell = -1 OR analystratingsell = -1 THEN CAST(-1 AS BIGINT) ELSE analystratingstrongsell + analystratingsell END AS analyst_rating_sell
FROM company_info_data
