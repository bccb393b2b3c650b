SELECT 'historical' AS feed, 'null_date' AS rule, symbol, date, open, high, low, close, volume FROM historical_data WHERE coalesce(date IS NULL, false)
UNION ALL
SELECT 'historical' AS feed, 'high_below_low' AS rule, symbol, date, open, high, low, close, volume FROM historical_data WHERE coalesce(high < low, false)
UNION ALL
SELECT 'historical' AS feed, 'open_outside' AS rule, symbol, date, open, high, low, close, volume FROM historical_data WHERE coalesce(open < low OR open > high, false)
UNION ALL
SELECT 'historical' AS feed, 'close_outside' AS rule, symbol, date, open, high, low, close, volume FROM historical_data WHERE coalesce(close < low OR close > high, false)
UNION ALL
SELECT 'historical' AS feed, 'nonpositive_price' AS rule, symbol, date, open, high, low, close, volume FROM historical_data WHERE coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, false)
UNION ALL
SELECT 'historical' AS feed, 'negative_volume' AS rule, symbol, date, open, high, low, close, volume FROM historical_data WHERE coalesce(volume < 0, false)
UNION ALL
SELECT 'daily' AS feed, 'null_date' AS rule, symbol, date, open, high, low, close, volume FROM daily_data WHERE coalesce(date IS NULL, false)
UNION ALL
SELECT 'daily' AS feed, 'high_below_low' AS rule, symbol, date, open, high, low, close, volume FROM daily_data WHERE coalesce(high < low, false)
UNION ALL
SELECT 'daily' AS feed, 'open_outside' AS rule, symbol, date, open, high, low, close, volume FROM daily_data WHERE coalesce(open < low OR open > high, false)
UNION ALL
SELECT 'daily' AS feed, 'close_outside' AS rule, symbol, date, open, high, low, close, volume FROM daily_data WHERE coalesce(close < low OR close > high, false)
UNION ALL
SELECT 'daily' AS feed, 'nonpositive_price' AS rule, symbol, date, open, high, low, close, volume FROM daily_data WHERE coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, false)
UNION ALL
SELECT 'daily' AS feed, 'negative_volume' AS rule, symbol, date, open, high, low, close, volume FROM daily_data WHERE coalesce(volume < 0, false)
