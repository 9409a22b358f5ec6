"""Primary key and foreign key checks. Both ignore null keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from leafledger.functions.nulls import all_not_null
from leafledger.schema import Field
from leafledger.sources import Source
from leafledger.sources.narrowing import prune_by_keys


def get_parent_keys(
    field: Field, source: Source, child_df: DataFrame | None = None
) -> DataFrame:
    """Return the parent table's keys in a single column named after the foreign key.

    If ``child_df`` is given, keys it does not reference may be pruned to keep small batches cheap.
    """
    parent_keys = source.read(field.parent).select(field.parent.key)
    if child_df is not None:
        parent_keys = prune_by_keys(
            parent_keys, field.parent.key, child_df.select(field.name)
        )
    return parent_keys.toDF(field.name)


def find_orphans(
    df: DataFrame, field: Field, source: Source, is_batch: bool = False
) -> DataFrame:
    """Find rows whose foreign key has no match in the parent table.

    Set ``is_batch`` to prune the parent keys when ``df`` may be much smaller than the parent table.
    """
    child_df = df.filter(all_not_null(field.name))
    parent_keys = get_parent_keys(field, source, child_df if is_batch else None)
    return child_df.join(parent_keys, field.name, "left_anti")


def find_duplicate_keys(lines: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Find queued primary keys that appear on multiple lines or already exist in the target.

    Lines are deduplicated first, so resending a line is not a violation.
    """
    key_stats = (
        lines.select(key, "id_envio", "id_fila")
        .filter(all_not_null(key))
        .distinct()
        .groupBy(key)
        .agg(
            count("*").alias("queued_lines"),
            count_distinct("id_envio").alias("statements"),
            F.min("id_fila").alias("first_id_fila"),
        )
    )
    target_df = prune_by_keys(target_df.select(key), key, lines.select(key))
    return (
        key_stats.join(target_df.withColumn("already_stored", lit(True)), key, "left")
        .fillna({"already_stored": False})
        .filter("already_stored OR queued_lines > 1")
        .select(key, "already_stored", "queued_lines", "statements", "first_id_fila")
    )
