SELECT symbol, timestamp AS date, open, dayhigh AS high, daylow AS low, price AS close, CAST(NULL AS DOUBLE) AS adjclose, volume, CAST(NULL AS BIGINT) AS unadjustedvolume, change, changespercentage AS changepercent,
       CAST(NULL AS DOUBLE) AS swap, CAST(NULL AS VARCHAR) AS label, CAST(NULL AS DOUBLE) AS changeovertime
FROM daily_quotes
