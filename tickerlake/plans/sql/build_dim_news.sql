WITH stg_news AS (
  SELECT md5(concat_ws('-', coalesce(CAST(symbol AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(url AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS news_id, symbol, title, url, time_published, summary, source, overall_sentiment_label, date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, url ORDER BY date DESC NULLS LAST, title DESC NULLS LAST, time_published DESC NULLS LAST, summary DESC NULLS LAST, source DESC NULLS LAST, overall_sentiment_label DESC NULLS LAST) AS rn FROM news_data) WHERE rn = 1)
SELECT * FROM stg_news
