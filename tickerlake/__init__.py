"""tickerlake: a Spark-native stock-market landing zone, warehouse and analytics library.

Landed JSON responses of four market-data feeds (price history, quotes, company
overviews, news sentiment) are decoded into typed raw tables; staging views key
and deduplicate them; company and news dimensions are rebuilt in full; and a
day-partitioned price fact table is loaded incrementally.  Analytics over the
published tables (returns, moving averages, as-of joins, sketches, graph
components, a sentiment model) are plain DataFrame jobs.
"""

__all__ = ["schemas"]
