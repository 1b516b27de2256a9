"""Sinks that keep Parquet and SQL tables consistent across interruptions, retries and reruns."""
