SELECT url, list_sort(list(DISTINCT symbol) FILTER (WHERE symbol IS NOT NULL)) AS symbols, count(DISTINCT symbol) AS n_symbols, count(*) AS rows
FROM news_data WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT symbol) >= 2
