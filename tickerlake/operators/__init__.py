"""DataFrame-to-DataFrame operators: deduplication, staging models, time series, joins, sketches."""
