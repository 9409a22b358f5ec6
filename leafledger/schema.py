"""Table and insert queue schemas, with their column constraints.

Parquet does not enforce length limits, keys or allowed values. These constraints are declared here
once, and the checks in ``leafledger.integrity`` are derived from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY_TYPE = LongType()
TEXT_TYPE = StringType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampNTZType()
KILOS_TYPE = IntegerType()
AMOUNT_TYPE = DecimalType(10, 2)
TOTAL_TYPE = DecimalType(20, 2)

# Allowed worker roles, spelled as they are stored.
ROLES = ("Capataz", "Cosechero", "Administrativo", "Encargado")

# Audit log action recorded for a new sale.
INSERT_ACTION = "INSERT"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Null satisfies every constraint except ``allowed``."""

    name: str
    type: DataType
    width: int | None = None
    parent: Table | None = None
    allowed: tuple[str, ...] = ()
    never_future: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def values(self) -> tuple[Field, ...]:
        """All fields except the primary key."""
        return self.fields[1:]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


@dataclass(frozen=True)
class Queue:
    """Lines pending insertion into ``target``, with dates and numbers still as raw strings.

    ``id_fila`` identifies a line, and a resubmitted line is an exact duplicate. ``recibido`` is the
    submission timestamp. If the queue has statements, lines that share an ``id_envio`` are accepted
    or rejected atomically.
    """

    name: str
    target: Table
    values: tuple[Field, ...]
    has_statements: bool = True

    @property
    def key(self) -> str:
        return "id_fila"

    @property
    def brings_keys(self) -> bool:
        """Whether a line may supply an explicit primary key."""
        return self.target.fields[0] in self.values

    @property
    def fields(self) -> tuple[Field, ...]:
        """The raw input fields."""
        statement_fields = (Field("id_envio", KEY_TYPE),) if self.has_statements else ()
        raw_fields = (
            Field(field.name, KEY_TYPE if field.type == KEY_TYPE else TEXT_TYPE)
            for field in self.values
        )
        return (
            Field(self.key, KEY_TYPE),
            *statement_fields,
            Field("recibido", TIMESTAMP_TYPE),
            *raw_fields,
        )

    @property
    def schema(self) -> StructType:
        return Table(self.name, self.fields).schema


ACCOUNT = Field("usuario", TEXT_TYPE, width=50)
ROLE = Field("rol", TEXT_TYPE, width=50, allowed=ROLES)

LOTS = Table(
    "lote",
    (
        Field("id_lote", KEY_TYPE),
        Field("nombre_lote", TEXT_TYPE, width=30),
        Field("hectareas", AMOUNT_TYPE),
        Field("ubicacion", TEXT_TYPE, width=50),
        Field("fecha_plantacion", DATE_TYPE),
    ),
)

WORKERS = Table(
    "persona",
    (
        Field("id_personal", KEY_TYPE),
        Field("nombre_completo", TEXT_TYPE, width=50),
        ROLE,
        Field("fecha_inicio", DATE_TYPE),
        Field("estado", TEXT_TYPE, width=20),
    ),
)

CUSTOMERS = Table(
    "cliente", (Field("id_cliente", KEY_TYPE), Field("nombre", TEXT_TYPE, width=70))
)

HARVESTS = Table(
    "cosecha",
    (
        Field("id_cosechas", KEY_TYPE),
        Field("id_lote", KEY_TYPE, parent=LOTS),
        Field("id_personal", KEY_TYPE, parent=WORKERS),
        Field("fecha_cosecha", DATE_TYPE, never_future=True),
        Field("kilos_cosechados", KILOS_TYPE),
    ),
)

DELIVERIES = Table(
    "entrega",
    (
        Field("id_entrega", KEY_TYPE),
        Field("id_cosecha", KEY_TYPE, parent=HARVESTS),
        Field("fecha_entrega", DATE_TYPE),
        Field("kilos_entregados", KILOS_TYPE),
    ),
)

SALES = Table(
    "venta",
    (
        Field("id_ventas", KEY_TYPE),
        Field("id_entrega", KEY_TYPE, parent=DELIVERIES),
        Field("id_cliente", KEY_TYPE, parent=CUSTOMERS),
        Field("fecha_venta", DATE_TYPE),
        Field("monto", AMOUNT_TYPE),
        Field("metodo_pago", TEXT_TYPE, width=50),
    ),
)

TASKS = Table(
    "tarea",
    (
        Field("id_tarea", KEY_TYPE),
        Field("id_lote", KEY_TYPE, parent=LOTS),
        Field("id_personal", KEY_TYPE, parent=WORKERS),
        Field("descripcion", TEXT_TYPE, width=50),
        Field("fecha", DATE_TYPE),
    ),
)

AUDIT_LOG = Table(
    "log_auditoria_ventas",
    (
        Field("id_log", KEY_TYPE),
        Field("id_venta", KEY_TYPE),
        Field("accion", TEXT_TYPE, width=20),
        ACCOUNT,
        Field("fecha_hora", TIMESTAMP_TYPE),
    ),
)

YIELD_FACT = Table(
    "hecho_rendimiento",
    (
        Field("id_hecho", KEY_TYPE),
        Field("id_lote", KEY_TYPE, parent=LOTS),
        Field("id_cliente", KEY_TYPE, parent=CUSTOMERS),
        Field("id_personal", KEY_TYPE, parent=WORKERS),
        Field("fecha_proceso", DATE_TYPE),
        Field("total_kilos_cosechados", LongType()),
        Field("total_monto_venta", TOTAL_TYPE),
        Field("rendimiento_por_hectarea", TOTAL_TYPE),
    ),
)

# In dependency order: parent tables precede their children.
RECORD_TABLES = (LOTS, WORKERS, CUSTOMERS, HARVESTS, DELIVERIES, SALES, TASKS)
INPUT_TABLES = (*RECORD_TABLES, AUDIT_LOG)
TABLES = (*INPUT_TABLES, YIELD_FACT)

# Tables in a tier reference only earlier tiers, so they can be processed in parallel.
DEPENDENCY_TIERS = (
    (LOTS, WORKERS, CUSTOMERS, AUDIT_LOG),
    (HARVESTS, TASKS, YIELD_FACT),
    (DELIVERIES,),
    (SALES,),
)

# Harvests weighed for a field trial. They are not included in HARVESTS.
TRIAL_HARVESTS = Table(
    "cosecha_ensayo", (Field("id_ensayo", KEY_TYPE), *HARVESTS.values)
)

# Typed lines for any table: ``tabla`` names the target, and other tables' columns are null.
LINE_HEADER = (
    Field("id_fila", KEY_TYPE),
    Field("id_envio", KEY_TYPE),
    Field("recibido", TIMESTAMP_TYPE),
    Field("tabla", TEXT_TYPE),
)
TYPED_LINES = Table(
    "insercion",
    (*LINE_HEADER, *{f.name: f for table in TABLES for f in table.fields}.values()),
)

HARVEST_QUEUE = Queue("carga_cosecha", HARVESTS, HARVESTS.values)
DELIVERY_QUEUE = Queue("carga_entrega", DELIVERIES, DELIVERIES.fields)
SALE_QUEUE = Queue("carga_venta", SALES, (ACCOUNT, *SALES.values))
TASK_QUEUE = Queue("carga_tarea", TASKS, TASKS.values, has_statements=False)

QUEUES = (HARVEST_QUEUE, DELIVERY_QUEUE, SALE_QUEUE, TASK_QUEUE)

# Arrivals record the load run each line arrived in, with one ``id_fila`` column per source.
ARRIVAL_SOURCES = {
    "fila_cosecha": HARVEST_QUEUE,
    "fila_entrega": DELIVERY_QUEUE,
    "fila_venta": SALE_QUEUE,
    "fila_insercion": TYPED_LINES,
}
ARRIVALS = Table(
    "llegada",
    (
        Field("id_llegada", KEY_TYPE),
        Field("fecha_corrida", DATE_TYPE),
        *(Field(n, KEY_TYPE) for n in ARRIVAL_SOURCES),
    ),
)
