"""Job-ad tracking analytics on Spark: from tracker messages to hourly facts and reports."""

__version__ = "0.1.0"
