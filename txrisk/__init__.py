"""Spark-native payment-fraud analytics.

Modules:
- ``sources``: table readers and writers with fixed schemas.
- ``functions``: column expressions shared by operators (hash draws, calendar, rounding).
- ``operators``: DataFrame-to-DataFrame building blocks (windows, graph, rules, metrics, drift).
- ``plans``: complete jobs over the payment tables, each a function of (spark, data_dir).
- ``streaming``: Structured Streaming jobs over the scoring-request feed.
"""

__version__ = "0.1.0"
