"""Point-in-time workforce analytics on Spark.

The package loads effective-dated HR tables (people, departments, memberships,
management terms, titles and pay) from Parquet or from SQL ``INSERT`` dump
text, resolves each person's state on any date, and computes headcounts,
manager rosters, pay statistics, data checks and a fixed-width text report.
Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans and distributes the work.
"""

from workforce.sources.tables import HrTables, read_tables

__all__ = ["HrTables", "read_tables"]
