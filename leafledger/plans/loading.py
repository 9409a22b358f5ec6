"""Initial load of a database from an input folder, preserving or reassigning the keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from leafledger.operators.concurrency import parallel_map
from leafledger.operators.joins import union_all
from leafledger.operators.ordering import add_row_numbers
from leafledger.schema import (
    DELIVERIES,
    HARVESTS,
    INPUT_TABLES,
    KEY_TYPE,
    RECORD_TABLES,
    SALES,
    TABLES,
    YIELD_FACT,
    Field,
    Table,
)
from leafledger.sources import Database, Folder

INITIAL_LOAD = "initial"
RENUMBERED_LOAD = "renumbered"


def load_tables(database: Database, source: Folder, *tables: Table) -> None:
    """Copy tables as is, unless already loaded. Nothing is written if any has a schema mismatch."""

    def copy_table(table: Table) -> None:
        database.append(table, source.read(table), INITIAL_LOAD)

    check_loadable(database, source, tables, INITIAL_LOAD)
    parallel_map(database.spark, copy_table, tables)


def load_database(database: Database, source: Folder) -> None:
    """Create all nine tables and copy the records. The fact table starts out empty."""
    load_tables(database, source, *INPUT_TABLES)
    database.register(YIELD_FACT)


def table_statistics(database: Database) -> DataFrame:
    """Return the row count, key range and null count of each table, read through the catalog."""

    def compute_statistics(table: Table) -> DataFrame:
        null_count_sql = " + ".join(
            f"count_if({column} IS NULL)" for column in table.columns
        )
        return database.spark.table(database.name_of(table)).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"min({table.key}) AS min_key",
            f"max({table.key}) AS max_key",
            f"{null_count_sql} AS null_cells",
        )

    return union_all(map(compute_statistics, TABLES))


def get_key_map_table(table: Table) -> Table:
    """Return the definition of the table that maps old keys to new keys."""
    return Table(
        f"{table.name}_key_map",
        (Field("old_key", KEY_TYPE), Field("new_key", KEY_TYPE)),
    )


def load_renumbered(database: Database, source: Folder) -> None:
    """Copy all records, assigning each table sequential keys from 1 in the order of its old keys.

    Foreign keys are remapped to match, and orphaned foreign keys become null.
    """
    check_loadable(database, source, RECORD_TABLES, RENUMBERED_LOAD)

    def assign_new_keys(table: Table) -> DataFrame:
        df = source.read(table).withColumnRenamed(table.key, "old_key")
        numbered = add_row_numbers(df, ["old_key"], "new_key")
        database.append(get_key_map_table(table), numbered, RENUMBERED_LOAD)
        return numbered.withColumnRenamed("new_key", table.key)

    numbered_by_table = dict(
        zip(RECORD_TABLES, parallel_map(database.spark, assign_new_keys, RECORD_TABLES))
    )

    def remap_and_write(table: Table) -> None:
        df = numbered_by_table[table]
        for field in table.values:
            if field.parent:
                key_map = database.read(get_key_map_table(field.parent)).toDF(
                    field.name, "new_key"
                )
                df = df.join(key_map, field.name, "left").drop(field.name)
                df = df.withColumnRenamed("new_key", field.name)
        database.append(table, df, RENUMBERED_LOAD)

    parallel_map(database.spark, remap_and_write, RECORD_TABLES)


def renumbered_sales(database: Database) -> DataFrame:
    """Return each sale's old key with its new key and those of its related records."""
    key_map = database.read(get_key_map_table(SALES)).toDF("old_id_ventas", "id_ventas")
    harvests = database.read(HARVESTS).withColumnRenamed("id_cosechas", "id_cosecha")
    return (
        key_map.join(database.read(SALES), "id_ventas")
        .join(database.read(DELIVERIES), "id_entrega", "left")
        .join(harvests, "id_cosecha", "left")
        .select(
            *key_map.columns,
            "id_entrega",
            "id_cliente",
            "id_cosecha",
            "id_lote",
            "id_personal",
        )
    )


def assign_keys_by_date(harvests: DataFrame) -> DataFrame:
    """Assign each harvest a ``new_key`` from 1, ordered by date (nulls last), then by old key."""
    order_by = [asc_nulls_last("fecha_cosecha"), "id_cosechas"]
    numbered = add_row_numbers(
        harvests.select("id_cosechas", "fecha_cosecha"), order_by, "new_key"
    )
    return numbered.select("id_cosechas", "new_key")


def check_loadable(
    database: Database, source: Folder, tables: tuple[Table, ...], load: str
) -> None:
    """Validate the source schemas and check that the target tables can accept an initial load.

    An initial load does not validate keys, so it requires empty tables and rejects input files
    that are added later. To detect those, each table has an empty marker folder named after the
    fingerprint of its source files.
    """

    def check_table(table: Table) -> None:
        source.verify(table)
        loads = database.loads(table)
        if loads and load not in loads:
            raise ValueError(
                f"{table.name} in {database.location} already holds other records"
            )
        marker_path = (
            f"{database.location}/_loaded/{table.name}/{source.fingerprint(table)}"
        )
        if not loads:
            database.files.make_folder(marker_path)
        elif not database.files.exists(marker_path):
            raise ValueError(
                f"The files of {source.path_of(table)} have changed since they were loaded. "
                "Send new records as inserts, or load into a new location."
            )

    parallel_map(database.spark, check_table, tables)
