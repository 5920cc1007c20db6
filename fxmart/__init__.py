"""fxmart: daily payment staging and per-currency metrics on Spark.

The package loads daily batches of money transfers and exchange rates into
day-partitioned staging tables, keeps them free of repeats and key conflicts,
and maintains a daily per-currency mart of converted totals, operation counts
and active senders. Every step is a DataFrame plan, so Spark decides how to
scan, shuffle and join at any data size.
"""

__version__ = "0.1.0"
