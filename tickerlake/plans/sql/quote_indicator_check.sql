WITH hb AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adjclose DESC NULLS LAST, unadjustedvolume DESC NULLS LAST, change DESC NULLS LAST, changepercent DESC NULLS LAST, vwap DESC NULLS LAST, label DESC NULLS LAST, changeovertime DESC NULLS LAST) AS rn
    FROM historical_data WHERE date IS NOT NULL) WHERE rn = 1),
hbn AS (SELECT symbol, date, close, high, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i FROM hb),
qd AS (SELECT DISTINCT symbol, timestamp FROM daily_quotes WHERE timestamp IS NOT NULL),
lastbar AS (SELECT q.symbol, q.timestamp, max(h.i) AS i FROM qd q JOIN hbn h ON h.symbol = q.symbol AND h.date <= q.timestamp GROUP BY q.symbol, q.timestamp),
avg50 AS (SELECT l.symbol, l.timestamp, CASE WHEN count(*) = 50 THEN avg(h.close) END AS avg50_calc FROM lastbar l JOIN hbn h ON h.symbol = l.symbol AND h.i > l.i - 50 AND h.i <= l.i GROUP BY l.symbol, l.timestamp),
yh AS (SELECT q.symbol, q.timestamp, max(h.high) AS yearhigh_calc FROM qd q JOIN hb h ON h.symbol = q.symbol AND h.date > q.timestamp - INTERVAL 365 DAY AND h.date <= q.timestamp GROUP BY q.symbol, q.timestamp)
SELECT d.symbol, d.timestamp, d.priceavg50, a.avg50_calc, d.yearhigh, y.yearhigh_calc
FROM daily_quotes d LEFT JOIN avg50 a ON a.symbol = d.symbol AND a.timestamp = d.timestamp
LEFT JOIN yh y ON y.symbol = d.symbol AND y.timestamp = d.timestamp
