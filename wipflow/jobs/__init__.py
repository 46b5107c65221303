"""Runnable jobs: each takes a Spark session and a folder of extract tables.

A job reads the tables it needs from ``root`` (``<root>/<table>.parquet``) with
their declared schemas, runs one operator chain as a single lazy plan and returns
the result DataFrame with a fixed column list. Jobs that maintain stores write
them under the session's shared checkpoint folder and return what they read back.

Several jobs carry a DuckDB statement that states the same result independently,
over the raw tables registered as views under their own names; the tests compare
the two.
"""
