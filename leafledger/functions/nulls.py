"""Predicates for filtering out rows with null values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
