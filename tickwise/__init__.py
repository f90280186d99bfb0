"""tickwise: stock-market feed processing and analytics on Spark.

The package turns landed company lists, daily quote snapshots and weekly broker
holdings into typed tables, keeps incremental price history and a versioned
company dimension, computes market summaries, leaderboards, volatility and
broker-flow sentiment, checks data quality and publishes date-partitioned
results that are safe to rerun.

Every transformation is a plain DataFrame function planned by Catalyst; only
the modules in ``sources``, ``sinks``, ``plans`` and ``streaming`` do I/O.
"""

__version__ = "0.1.0"
