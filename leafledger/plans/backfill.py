"""Backfill a synthetic, seasonal harvest history where real records are unavailable."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from leafledger.functions.dates import is_peak_season
from leafledger.integrity.gates import require_valid
from leafledger.operators.concurrency import parallel_map
from leafledger.operators.ordering import number_presorted_rows, add_row_numbers
from leafledger.operators.skew import repartition_for_explode
from leafledger.plans.journal import complete_pending_loads
from leafledger.schema import HARVESTS, KILOS_TYPE, LOTS, WORKERS
from leafledger.sources import Database, Source

# First month of the history, kilos per harvest in and out of peak season, and the pickers' role.
HISTORY_START = date(2016, 1, 1)
PEAK_KILOS = range(6000, 8000)
OFF_PEAK_KILOS = range(2500, 4000)
PICKER_ROLE = "Cosechero"

_BACKFILL_LOAD_PREFIX = "seasonal-backfill-"
_LOT_MONTH_KEY = ["fecha_cosecha", "id_lote"]


def generate_seasonal_harvests(
    lots: DataFrame,
    workers: DataFrame,
    as_of: date,
    seed: int,
    start: date = HISTORY_START,
    after_key: int = 0,
) -> DataFrame:
    """Generate a harvest per lot on the first of each month, from ``start``'s month to ``as_of``.

    Kilos and picker are derived from a hash of seed, lot and month, so they are stable across
    partitionings and task retries. Keys start at ``after_key + 1``, ordered by month, then lot.
    They are computed from the lot's rank, so only the lots need sorting, not the full history.
    """
    spark = lots.sparkSession
    pickers = workers.filter(col("rol") == PICKER_ROLE)
    (ranked_lots, lot_count), (ranked_pickers, picker_count) = parallel_map(
        spark, _rank_keys, [lots.select("id_lote"), pickers.select("id_personal")]
    )
    month_count = max(0, (as_of.year - start.year) * 12 + as_of.month - start.month + 1)

    def sample_by_hash(salt: str, choices: range) -> Column:
        hash_value = xxhash64(lit(f"{seed}:{salt}"), "id_lote", "fecha_cosecha")
        return pmod(hash_value, lit(max(len(choices), 1))) + choices.start

    harvest_id = col("month").cast("long") * lot_count + col("rank") + after_key
    kilos = when(
        is_peak_season("fecha_cosecha"), sample_by_hash("kilos", PEAK_KILOS)
    ).otherwise(sample_by_hash("kilos", OFF_PEAK_KILOS))
    return (
        repartition_for_explode(ranked_lots, lot_count * month_count, "id_lote")
        .withColumn(
            "month",
            explode(F.slice(sequence(lit(0), lit(month_count)), 1, month_count)),
        )
        .withColumn("fecha_cosecha", add_months(lit(start.replace(day=1)), "month"))
        .select(
            harvest_id.alias("id_cosechas"),
            "id_lote",
            "fecha_cosecha",
            kilos.cast(KILOS_TYPE).alias("kilos_cosechados"),
            sample_by_hash("picker", range(1, picker_count + 1)).alias("rank"),
        )
        .join(ranked_pickers, "rank", "left")
        .select(*HARVESTS.columns)
    )


def backfill_harvests(
    database: Database, as_of: date, seed: int, parents: Source | None = None
) -> DataFrame:
    """Validate and append missing lot-months, then return the synthetic history up to ``as_of``.

    The backfill is incremental and idempotent: a later date or a new lot adds only the missing
    rows. A different seed is rejected, because rows generated with the original one are immutable.
    """
    parents = parents or database

    def validate(history: DataFrame) -> None:
        require_valid(history.drop(HARVESTS.key), HARVESTS, parents, as_of)

    def build_load_name(load_number: int) -> str:
        return f"{_BACKFILL_LOAD_PREFIX}{load_number:06d}-seed{seed}"

    complete_pending_loads(database, HARVESTS)
    loads = list_backfill_loads(database)
    if loads and loads[0] != build_load_name(0):
        raise ValueError(
            f"The history in {loads[0]} was drawn with another seed than {seed}"
        )
    lots = parents.read(LOTS)
    workers = parents.read(WORKERS)
    max_key = database.largest_key(HARVESTS)
    new_harvests = generate_seasonal_harvests(
        lots, workers, as_of, seed, after_key=max_key
    )
    if loads:
        missing = new_harvests.drop(HARVESTS.key).join(
            database.read(HARVESTS, loads), _LOT_MONTH_KEY, "left_anti"
        )
        new_harvests = add_row_numbers(
            missing, _LOT_MONTH_KEY, HARVESTS.key, after=max_key
        )
    if not (loads and new_harvests.isEmpty()):
        database.append(HARVESTS, new_harvests, build_load_name(len(loads)), validate)
    return database.read(HARVESTS, list_backfill_loads(database)).filter(
        col("fecha_cosecha") <= as_of
    )


def list_backfill_loads(database: Database) -> list[str]:
    """List the harvest table's backfill loads, oldest first."""
    return [
        load
        for load in database.loads(HARVESTS)
        if load.startswith(_BACKFILL_LOAD_PREFIX)
    ]


def _rank_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    return number_presorted_rows(keys.orderBy(*keys.columns), "rank")
