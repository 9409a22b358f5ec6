"""Full-table audits for violations that unvalidated loads may have introduced."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from leafledger.integrity.values import is_too_long
from leafledger.operators.joins import union_all
from leafledger.schema import TABLES, YIELD_FACT, Table


def audit_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Audit all nine tables for null or duplicate keys, overlong strings and orphaned fact rows.

    Returns one finding per table, column, reason and ``bad_value``, with the affected row count.
    Values are aggregated before the parent lookup, so frequent values add no join cost.
    """
    return union_all(
        findings for table in TABLES for findings in _audit_table(table, tables)
    )


def _audit_table(
    table: Table, tables: Mapping[Table, DataFrame]
) -> Iterator[DataFrame]:
    def to_findings(value_counts: DataFrame, reason: Column) -> DataFrame:
        column = value_counts.columns[0]
        return value_counts.select(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            reason.alias("reason"),
            col(column).cast("string").alias("bad_value"),
            col("count").alias("row_count"),
        )

    df = tables[table]
    is_null_key = isnull(table.key)
    invalid_keys = (
        df.groupBy(table.key).count().filter(is_null_key | (col("count") > 1))
    )
    yield to_findings(
        invalid_keys, when(is_null_key, "null_key").otherwise("repeated_key")
    )
    for field in table.values:
        if field.width:
            overlong_values = (
                df.filter(is_too_long([field])).groupBy(field.name).count()
            )
            yield to_findings(overlong_values, lit("too_long"))
        if field.parent and table == YIELD_FACT:
            key_counts = df.groupBy(field.name).count().dropna()
            parent_keys = tables[field.parent].select(
                col(field.parent.key).alias(field.name)
            )
            orphans = key_counts.join(parent_keys.distinct(), field.name, "left_anti")
            yield to_findings(orphans, lit("missing_parent"))
