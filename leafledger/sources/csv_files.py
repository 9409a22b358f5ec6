"""Lossless table import and export as standard CSV (RFC 4180 quoting, UTF-8, ISO dates).

Null is an empty field and the empty string is ``""``, so no string is reserved as a null sentinel.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from leafledger.schema import Table

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable (one task reads each file), so keep the files small.
ROWS_PER_FILE = 2_000_000


def export_csv(df: DataFrame, table: Table, path: str) -> None:
    """Write the rows to a new directory of CSV files. Fails if the directory exists."""
    writer = df.select(*table.columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, nullValue="", emptyValue='""')


def import_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read CSV files with the table's schema. Fails on a header mismatch or malformed record."""
    reader = spark.read.schema(table.schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # Spark reads strings equal to nullValue as null even when quoted, so use a sentinel that
        # never occurs in the data. Empty fields are read as null regardless of nullValue.
        nullValue=uuid.uuid4().hex,
    )
