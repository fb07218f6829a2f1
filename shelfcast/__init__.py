"""shelfcast: retail demand analytics on Spark.

Daily sales history in, week-ahead forecasts, demand alerts, reporting
tables and real-time surge alerts out.  Every job is a Spark DataFrame or
Structured Streaming plan; see the README for the list of jobs.
"""

__version__ = "0.1.0"
