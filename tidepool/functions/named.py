"""Named SQL functions registered for use in queries."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_date_format_function(spark: SparkSession, name: str = "my_date_format") -> str:
    """Register ``name(ts, pattern)``: ``ts`` formatted with ``pattern`` in the session zone.

    It is a SQL function whose body is the built-in ``date_format``, so it
    runs in the JVM and inlines into generated code; no Python is involved.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ts TIMESTAMP, pattern STRING) "
        "RETURNS STRING RETURN date_format(ts, pattern)"
    )
    return name
