SELECT * FROM historical_data h WHERE h.symbol IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
