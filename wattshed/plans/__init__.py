"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries compose the operators and jobs. Job output is written to a new scratch folder, so a query never
modifies its inputs. Each ``*_sql`` module defines the same results as its sibling module in DuckDB
SQL, as an independent reference implementation for the tests.
"""
