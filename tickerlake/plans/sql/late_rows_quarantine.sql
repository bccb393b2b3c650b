WITH src AS (
  SELECT 'historical' AS feed, * FROM (SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS stock_id, * FROM historical_data)
  UNION ALL
  SELECT 'daily' AS feed, * FROM (SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS stock_id, symbol, date, open, high, low, close, adjclose, volume, unadjustedvolume, change, changepercent, swap AS vwap, label, changeovertime FROM daily_data)),
m AS (SELECT max(date) AS mark FROM fact_stocks_prior)
SELECT feed, CASE WHEN date IS NULL THEN 'null_date' ELSE 'not_after_mark' END AS reason, src.* EXCLUDE (feed)
FROM src, m WHERE m.mark IS NOT NULL AND (date IS NULL OR date <= m.mark)
