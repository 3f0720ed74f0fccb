"""clickpulse: clickstream analytics for an electronics shop, built on Spark.

The library reads the shop's event log (typed tables, CSV export files or a
JSON message topic) and produces the brand report, per-batch and windowed
event counts, chart series and data-quality reports.  Every job is a Spark
DataFrame plan: operators are ``DataFrame -> DataFrame`` or
``Column -> Column`` functions shared by batch and streaming code.
"""

__version__ = "0.1.0"
