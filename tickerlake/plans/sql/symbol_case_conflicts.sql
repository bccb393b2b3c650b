WITH s AS (
  SELECT symbol FROM historical_data WHERE symbol IS NOT NULL
  UNION ALL SELECT symbol FROM daily_data WHERE symbol IS NOT NULL
  UNION ALL SELECT symbol FROM daily_quotes WHERE symbol IS NOT NULL
  UNION ALL SELECT symbol FROM company_info_data WHERE symbol IS NOT NULL
  UNION ALL SELECT symbol FROM news_data WHERE symbol IS NOT NULL
  UNION ALL SELECT symbol FROM fact_stocks_prior WHERE symbol IS NOT NULL
  UNION ALL SELECT symbol FROM watchlist WHERE symbol IS NOT NULL),
c AS (SELECT symbol, count(*) AS n FROM s GROUP BY symbol)
SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS normalized, list_sort(list(symbol)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM c GROUP BY normalized HAVING count(*) >= 2
