"""Predefined queries over the tables in `sources.catalog`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that can be expressed in SQL
have an adjacent constant with the equivalent DuckDB statement, and the tests compare the results.
"""

from datetime import UTC, datetime

# Snapshot timestamp of the tables, also used as the logical run time of these queries.
RUN_AT = datetime(2024, 3, 1, tzinfo=UTC)
