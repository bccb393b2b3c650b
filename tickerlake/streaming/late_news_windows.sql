SELECT source, time_published, count(DISTINCT url) FILTER (date - time_published <= 7) AS articles,
  count(*) FILTER (date - time_published > 7) AS late_rows
FROM news_data WHERE time_published IS NOT NULL GROUP BY source, time_published
