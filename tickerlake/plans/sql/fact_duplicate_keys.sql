WITH src AS (
  SELECT 'historical' AS feed, * FROM (SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS stock_id, * FROM historical_data)
  UNION ALL
  SELECT 'daily' AS feed, * FROM (SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS stock_id, symbol, date, open, high, low, close, adjclose, volume, unadjustedvolume, change, changepercent, swap AS vwap, label, changeovertime FROM daily_data))
SELECT stock_id, min(symbol) AS symbol, min(date) AS date, count(*) AS copies, count(*) FILTER (WHERE feed = 'historical') AS in_historical,
       count(*) FILTER (WHERE feed = 'daily') AS in_daily, count(DISTINCT close) AS distinct_closes
FROM src GROUP BY stock_id HAVING count(*) >= 2
