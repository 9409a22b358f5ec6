"""Streaming jobs for incoming harvests: pre-insert validation and running aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from leafledger.functions.measures import kilos_per_hectare
from leafledger.integrity.gates import validate_lines
from leafledger.operators.joins import union_all
from leafledger.operators.lineage import cached
from leafledger.reports.standard import monthly_totals
from leafledger.schema import HARVEST_QUEUE
from leafledger.sources import Source
from leafledger.sources.stored import StoredTable
from leafledger.streaming.runner import Stream, batch_load_name
from leafledger.streaming.upserts import UpsertingStream, sum_columns

ACCEPTED = "accepted"

_STAGED_SCHEMA = """id_fila bigint, id_envio bigint, recibido timestamp_ntz, verdict string,
    id_lote bigint, id_personal bigint, fecha_cosecha date, kilos_cosechados int"""
_RAW_SCHEMA = "raw_fecha_cosecha string, raw_kilos_cosechados string"


def validate_harvest_lines(lines_df: DataFrame, parents: Source) -> DataFrame:
    """Return each line with its parsed values, raw strings and first matching ``verdict``."""
    verdict = coalesce(
        "faults.fecha_cosecha",
        when(isnotnull("faults.kilos_cosechados"), "bad_kilos"),
        when(isnotnull("faults.id_lote"), "unknown_lot"),
        when(isnotnull("faults.id_personal"), "unknown_worker"),
        lit(ACCEPTED),
    )
    return validate_lines(lines_df, HARVEST_QUEUE, parents).select(
        "id_fila",
        "id_envio",
        "recibido",
        verdict.alias("verdict"),
        "typed.*",
        col("fecha_cosecha").alias("raw_fecha_cosecha"),
        col("kilos_cosechados").alias("raw_kilos_cosechados"),
    )


class HarvestValidator(Stream):
    """Routes valid queued lines to staging and invalid ones to quarantine, exactly once.

    Lines are validated independently. Invalid lines do not raise, since the error would recur on
    every restart.
    """

    @property
    def staging(self) -> StoredTable:
        return self._stored("staging", _STAGED_SCHEMA)

    @property
    def quarantine(self) -> StoredTable:
        return self._stored("quarantine", f"{_STAGED_SCHEMA}, {_RAW_SCHEMA}")

    def start(self, lines_df: DataFrame, parents: Source) -> StreamingQuery:
        history = self._history("lines", lines_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_name = batch_load_name(batch_id)
            new_df = history.admit(batch_df, load_name)
            if self.quarantine.holds(load_name):
                new_df = new_df.join(
                    self.quarantine.read([load_name]), "id_fila", "left_anti"
                )
            is_valid = col("verdict") == ACCEPTED
            # Write to quarantine first. Parent tables are append-only, so after a crash between the
            # two writes, the remaining lines are still valid on replay.
            with cached(validate_harvest_lines(new_df, parents)) as validated_df:
                self.quarantine.append(validated_df.filter(~is_valid), load_name)
                self.staging.append(validated_df.filter(is_valid), load_name)

        return self._for_each_batch(lines_df, process_batch)

    def read(self) -> DataFrame:
        return union_all([self.staging.read(), self.quarantine.read()])


class MonthlyHarvest(UpsertingStream):
    """Harvest count and total kilos per month. Late records update their month, however old."""

    columns = "mes string, harvests bigint, kilos_totales bigint"
    key = ("mes",)

    def start(self, harvests_df: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(monthly_totals(batch_df)) as batch_totals_df:
                updates_df = self._added_to_stored(
                    batch_totals_df, *sum_columns("harvests", "kilos_totales")
                )
                self._upsert(updates_df, batch_id)

        return self._for_each_batch(
            harvests_df.select("fecha_cosecha", "kilos_cosechados"), process_batch
        )


class ProductionByLot(UpsertingStream):
    """All-time kilos and yield per lot. Each batch joins and upserts only the affected lots."""

    columns = """id_lote bigint, nombre_lote string, harvests bigint, total_kilos_historico bigint,
        last_harvest date, rendimiento decimal(20,2)"""
    key = ("id_lote",)

    def start(self, harvests_df: DataFrame, lots_df: DataFrame) -> StreamingQuery:
        agg_exprs = [
            *sum_columns("harvests", "total_kilos_historico"),
            F.max("last_harvest").alias("last_harvest"),
        ]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df.groupBy("id_lote").agg(*agg_exprs)) as batch_totals_df:
                updates_df = self._added_to_stored(batch_totals_df, *agg_exprs).join(
                    lots_df, "id_lote"
                )
                yield_per_hectare = kilos_per_hectare("total_kilos_historico")
                self._upsert(
                    updates_df.withColumn("rendimiento", yield_per_hectare), batch_id
                )

        increments_df = harvests_df.selectExpr(
            "id_lote",
            "1 AS harvests",
            "kilos_cosechados AS total_kilos_historico",
            "fecha_cosecha AS last_harvest",
        )
        return self._for_each_batch(increments_df, process_batch)
