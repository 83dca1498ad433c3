"""keyflow: keyed sensor-stream analytics on Spark.

Every job is a DataFrame-in, DataFrame-out function.  Order-sensitive work
(rolling aggregates, alerts, changelogs, late-data rules) takes an explicit
arrival-order column instead of relying on the order rows happen to be read
in, so the same function gives the same answer on one core or a thousand
executors, in batch and on Structured Streaming.
"""

__version__ = "0.1.0"
