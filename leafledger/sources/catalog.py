"""Spark catalog helpers that expose stored tables by name to SQL and the DataFrame API."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from leafledger.operators.lineage import new_scratch_path
from leafledger.schema import Table
from leafledger.sources.filesystem import FileSystem
from leafledger.sources.folder import Folder


def namespace_for(kind: str, path: str) -> str:
    """Return a deterministic namespace name that is unique to the path."""
    return f"leafledger_{kind}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def qualify_name(namespace: str, name: str) -> str:
    """Return the quoted, qualified SQL name of a table, view or function."""
    return f"{quote_identifier(namespace)}.{quote_identifier(name)}"


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {sql_string_literal(location)}"
    )


def register_table(
    spark: SparkSession, namespace: str, table: Table, path: str
) -> None:
    """Create or update an external table over the Parquet files currently under ``path``."""
    name = qualify_name(namespace, table.name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(path)}")
    else:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {sql_string_literal(path)}"
        )


def write_bucketed_table(
    df: DataFrame, namespace: str, table: Table, path: str, num_buckets: int
) -> None:
    """Write one sorted file per bucket.

    Spark only supports bucketed writes to a catalog table, so an external table is created and
    then dropped, leaving its files in place.
    """
    name = _bucketed_table_name(namespace, table, path)
    writer = df.repartition(num_buckets, table.key).write.bucketBy(
        num_buckets, table.key
    )
    writer.sortBy(table.key).saveAsTable(name, "parquet", path=path)
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_bucketed_table(
    spark: SparkSession, namespace: str, table: Table, path: str, num_buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed_table`` through a table that declares its bucket spec."""
    name = _bucketed_table_name(namespace, table, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({table.key}) SORTED BY ({table.key}) INTO {num_buckets} BUCKETS "
        f"LOCATION {sql_string_literal(path)}"
    )
    return spark.table(name)


def _bucketed_table_name(namespace: str, table: Table, path: str) -> str:
    return qualify_name(namespace, namespace_for(f"{table.name}_buckets", path))


def rename_table(
    spark: SparkSession, namespace: str, old_name: str, new_name: str
) -> None:
    """Rename a table in the catalog if it is registered under the old name."""
    if spark.catalog.tableExists(qualify_name(namespace, old_name)):
        spark.sql(
            f"ALTER TABLE {qualify_name(namespace, old_name)} RENAME TO {qualify_name(namespace, new_name)}"
        )


def register_folder(folder: Folder, *tables: Table) -> str:
    """Register input tables as external tables, without copying data, and return the namespace."""
    spark = folder.spark
    fs = FileSystem(spark, folder.path)
    namespace = namespace_for("input", fs.absolute(folder.path))
    create_namespace(spark, namespace, new_scratch_path(spark, "namespace"))
    for table in tables:
        register_table(spark, namespace, table, fs.absolute(folder.path_of(table)))
    return namespace


def sql_string_literal(value: str | None) -> str:
    """Return the value as an escaped SQL string literal, or ``NULL`` for None."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
