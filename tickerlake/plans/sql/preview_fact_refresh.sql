WITH refreshed AS (
SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS stock_id, * FROM historical_data
UNION ALL
SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS stock_id, symbol, date, open, high, low, close, adjclose, volume, unadjustedvolume, change, changepercent, swap AS vwap, label, changeovertime FROM daily_data),
sides AS (SELECT 0 AS side, * FROM fact_stocks_stopped UNION ALL BY NAME SELECT 1 AS side, * FROM refreshed),
contents AS (SELECT * EXCLUDE (side), count(*) FILTER (side = 0) AS before, count(*) FILTER (side = 1) AS after FROM sides GROUP BY ALL),
keys AS (SELECT stock_id, sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after FROM contents GROUP BY stock_id HAVING bool_or(before != after)),
changes AS (
  SELECT stock_id, [name FOR name IN [
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || symbol::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || symbol::VARCHAR, '')) FILTER (side = 1)) THEN 'symbol' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || date::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || date::VARCHAR, '')) FILTER (side = 1)) THEN 'date' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || open::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || open::VARCHAR, '')) FILTER (side = 1)) THEN 'open' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || high::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || high::VARCHAR, '')) FILTER (side = 1)) THEN 'high' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || low::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || low::VARCHAR, '')) FILTER (side = 1)) THEN 'low' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || close::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || close::VARCHAR, '')) FILTER (side = 1)) THEN 'close' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || adjclose::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || adjclose::VARCHAR, '')) FILTER (side = 1)) THEN 'adjclose' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || volume::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || volume::VARCHAR, '')) FILTER (side = 1)) THEN 'volume' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || unadjustedvolume::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || unadjustedvolume::VARCHAR, '')) FILTER (side = 1)) THEN 'unadjustedvolume' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || change::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || change::VARCHAR, '')) FILTER (side = 1)) THEN 'change' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || changepercent::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || changepercent::VARCHAR, '')) FILTER (side = 1)) THEN 'changepercent' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || vwap::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || vwap::VARCHAR, '')) FILTER (side = 1)) THEN 'vwap' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || label::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || label::VARCHAR, '')) FILTER (side = 1)) THEN 'label' END,
    CASE WHEN list_sort(list(DISTINCT coalesce('=' || changeovertime::VARCHAR, '')) FILTER (side = 0)) IS DISTINCT FROM list_sort(list(DISTINCT coalesce('=' || changeovertime::VARCHAR, '')) FILTER (side = 1)) THEN 'changeovertime' END] IF name IS NOT NULL] AS names
  FROM sides WHERE stock_id IN (SELECT stock_id FROM keys WHERE rows_before > 0 AND rows_after > 0) GROUP BY stock_id)
SELECT stock_id, CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS status,
  rows_before, rows_after, coalesce(names, []) AS changed_columns
FROM keys LEFT JOIN changes USING (stock_id)
