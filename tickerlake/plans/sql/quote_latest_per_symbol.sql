SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC NULLS LAST, name DESC NULLS LAST, price DESC NULLS LAST, changespercentage DESC NULLS LAST, change DESC NULLS LAST, daylow DESC NULLS LAST, dayhigh DESC NULLS LAST, yearhigh DESC NULLS LAST, yearlow DESC NULLS LAST, marketcap DESC NULLS LAST, priceavg50 DESC NULLS LAST, priceavg200 DESC NULLS LAST, exchange DESC NULLS LAST, volume DESC NULLS LAST, avgvolume DESC NULLS LAST, open DESC NULLS LAST, previousclose DESC NULLS LAST, eps DESC NULLS LAST, pe DESC NULLS LAST, sharesoutstanding DESC NULLS LAST) AS rn
  FROM daily_quotes WHERE symbol IS NOT NULL) WHERE rn = 1
