"""tidewater: DataFrame operators and analysis jobs on Spark SQL and MLlib.

Operators are plain functions from DataFrame to DataFrame that compose with
``df.transform``.  Jobs in :mod:`tidewater.plans` read raw tables from a folder
and return result DataFrames; streaming jobs live in :mod:`tidewater.streaming`.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
