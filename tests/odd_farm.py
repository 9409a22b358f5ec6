"""Generate a small farm dataset covering the edge cases the schema allows.

All data is synthetic, including the malformed dates and numbers. Keys may be orphaned, negative or
wider than 32 bits, and values include ties, boundary cases and nulls. Foreign keys are skewed: one
row in each parent table is referenced by a third of the child rows.
"""

import random
from datetime import date, datetime, timedelta

from leafledger.schema import (
    ARRIVALS,
    AUDIT_LOG,
    CUSTOMERS,
    DELIVERIES,
    DELIVERY_QUEUE,
    HARVEST_QUEUE,
    HARVESTS,
    LOTS,
    SALE_QUEUE,
    SALES,
    TASK_QUEUE,
    TASKS,
    WORKERS,
    Queue,
    Table,
)

NAMES = ["Alto", "Bajo", ""]
AREAS = ["0.00", "-3.00", "0.01", "40.00", "8.00", "15.50", "99999999.99"]
LOCATIONS = ["Río Añil, Sur", " RIO ANIL , sur ", "Ri\u0301o An\u0303il, Sur"]
LOCATIONS += ["Loma", "", " ", ",", "A, B, C"]
ROLE_TEXTS = [
    "Cosechero",
    "Cosechero",
    "capatáz  ",
    "ENCARGADO",
    "Administra\u0301tivo",
]
ROLE_TEXTS += [" Capataz", "", "Peón"]
COMPANY_NAMES = [
    "Sol SA",
    "sol  sa ",
    "Sól SB",
    "Sol B",
    "Sal B",
    "So🌱 SA",
    "Luna",
    "Lnua",
    "",
    "x",
    "y",
]
START_DATES = [
    "2020-02-29",
    "2016-02-28",
    "2021-03-01",
    "2026-09-01",
    "2027-02-28",
    "2028-02-29",
]
BOUNDARY_DATES = [
    "2025-02-28",
    "2025-03-01",
    "2026-02-28",
    "2026-03-01",
    "2026-01-29",
    "2024-02-29",
]
KILOS = [0, -7, 23, 41, 5000, 5000, 2**31 - 1, -(2**31)]
AMOUNTS = ["0.00", "-15.25", "0.01", "100.00", "100.00", "25000000.00", "99999999.99"]
PAYMENT_METHODS = [
    "Pagaré",
    " PAGARE ",
    "pagare\u0301",
    "Giro  postal",
    "Giro postal",
    "",
    "  ",
    "Nº 2",
]
TASK_DESCRIPTIONS = [
    "Fumigación",
    " FUMIGACION, 2ª",
    "Poda",
    'Poda; "ya"\\',
    "a\r\nb\t",
]
TASK_DESCRIPTIONS += ["NULL", "\\N", "", "é" * 50]
ACCOUNTS = ["ana", "ana", "Ana", "luz", ""]

GOOD_DATES = ["2025-01-01", " 2019-06-30  ", "2024-02-29"]
BAD_DATES = [
    "",
    "2025-02-30",
    "2025-4-1",
    "2025-04",
    "2025-01-01\n",
    "0000-01-01",
    "\t2025-01-01",
]
GOOD_KILOS = ["6497", " +12 ", "-0", "0" * 30 + "7", "2147483647", "-2147483648"]
BAD_KILOS = ["", "2147483648", "9" * 40, "1.0", "1e3", "٣", "12\n", "- 1", "6497 kg"]
GOOD_AMOUNTS = [
    "10",
    " +7.5 ",
    "-0.005",
    "0.004" + "9" * 40,
    "99999999.994",
    "60000000",
]
BAD_AMOUNTS = ["", "99999999.995", ".5", "5.", "1,5", "NaN", "1e2", "9" * 50]


class _RandomValueGenerator(random.Random):
    def keys(self, count: int) -> list[int]:
        return [-4, 0, *sorted(self.sample(range(1, 3 * count), count - 3)), 2**33]

    def nullable(self, value: object) -> object:
        return None if self.random() < 0.07 else value

    def one_of(self, values: list) -> object:
        return self.nullable(self.choice(values))

    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.05
    ) -> object:
        return self.one_of(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def parent(self, parent_rows: list[tuple]) -> int | None:
        if self.random() < 1 / 3:
            return parent_rows[3][0]
        return self.mostly([row[0] for row in parent_rows], [-99, 2**33 + 1, 2**40])

    def day(self) -> object:
        year = self.randint(2020, 2025)
        month = self.choice([2, 3, 5, 6, 12])
        return self.mostly(
            [date(year, month, self.randint(1, 28))], BOUNDARY_DATES, 0.1
        )

    def kilos(self) -> object:
        return self.mostly([self.randint(900, 1100)], KILOS, 0.2)

    def amount(self) -> object:
        return self.mostly(
            [f"{self.randint(1, 9999)}.{self.randint(10, 99)}"], AMOUNTS, 0.4
        )

    def records(self, count: int, make_values) -> list[tuple]:
        """Generate rows, some of which duplicate the previous row's values under a new key."""
        rows = []
        for key in self.keys(count):
            rows.append(
                (
                    key,
                    *(rows[-1][1:] if rows and self.random() < 0.1 else make_values()),
                )
            )
        return rows

    def lines(self, count: int, make_values, statements: bool = True) -> list[tuple]:
        """Generate shuffled queue lines with duplicates, optionally grouped into small statements."""
        rows, statement_id = [], 0
        for line_id in self.keys(count):
            statement_id += self.random() < 0.6
            subsecond_offset = timedelta(microseconds=self.choice([0, 0, 1, 999_999]))
            received_at = (
                datetime(2025, 3, 9, 2, 30)
                + timedelta(15 * self.randrange(12))
                + subsecond_offset
            )
            header = (
                (line_id, statement_id, received_at)
                if statements
                else (line_id, received_at)
            )
            rows.append((*header, *make_values(received_at.date())))
        rows += self.choices(rows, k=count // 5)
        self.shuffle(rows)
        return rows

    def date_text(self, received_date: date) -> object:
        return self.mostly(
            [*GOOD_DATES, received_date],
            [*BAD_DATES, *[received_date + timedelta(1)] * 4],
            0.12,
        )


def generate_edge_case_farm(seed: int) -> dict[Table | Queue, list[tuple]]:
    rng = _RandomValueGenerator(seed)
    one_of = rng.one_of
    mostly = rng.mostly
    parent_key = rng.parent
    random_date = rng.day

    def make_audit_timestamp() -> datetime | None:
        offset = timedelta(
            minutes=15 * rng.randrange(200), microseconds=rng.choice([0, 0, 1])
        )
        return rng.nullable(
            rng.choice([datetime(2025, 3, 8), datetime(2024, 12, 31)]) + offset
        )

    lots = rng.records(
        30, lambda: (one_of(NAMES), one_of(AREAS), one_of(LOCATIONS), random_date())
    )
    workers = rng.records(
        60, lambda: (one_of(NAMES), one_of(ROLE_TEXTS), one_of(START_DATES), "")
    )
    customers = rng.records(40, lambda: (one_of(COMPANY_NAMES),))
    harvests = rng.records(
        500, lambda: (parent_key(lots), parent_key(workers), random_date(), rng.kilos())
    )
    deliveries = rng.records(
        400, lambda: (parent_key(harvests), random_date(), rng.kilos())
    )
    sales = rng.records(
        400,
        lambda: (
            parent_key(deliveries),
            parent_key(customers),
            random_date(),
            rng.amount(),
            one_of(PAYMENT_METHODS),
        ),
    )
    requested_delivery_ids = [
        *range(5000, 5200),
        *[None] * 30,
        *(row[0] for row in deliveries[:20]),
    ]

    def make_harvest_line(received_date: date) -> tuple:
        return (
            parent_key(lots),
            parent_key(workers),
            rng.date_text(received_date),
            mostly(GOOD_KILOS, BAD_KILOS),
        )

    def make_delivery_line(received_date: date) -> tuple:
        kilos = mostly(GOOD_KILOS, BAD_KILOS)
        return (
            rng.choice(requested_delivery_ids),
            parent_key(harvests),
            rng.date_text(received_date),
            kilos,
        )

    def make_sale_line(received_date: date) -> tuple:
        return (
            mostly(ACCOUNTS, ["🌱" * 50, "u" * 51]),
            mostly([parent_key(deliveries)], requested_delivery_ids, 0.2),
            parent_key(customers),
            rng.date_text(received_date),
            mostly(GOOD_AMOUNTS, BAD_AMOUNTS, 0.1),
            mostly(PAYMENT_METHODS, ["p" * 50 + " "]),
        )

    def make_task_line(received_date: date) -> tuple:
        description = mostly(
            TASK_DESCRIPTIONS, ["e\u0301" * 26, "🌱" * 50, "🌱" * 51], 0.2
        )
        return (
            parent_key(lots),
            parent_key(workers),
            description,
            rng.date_text(received_date),
        )

    def make_audit_entry() -> tuple:
        return (
            parent_key(sales),
            mostly(["INSERT"], ["insert", "NOTA"]),
            one_of(ACCOUNTS),
            make_audit_timestamp(),
        )

    def make_arrival() -> tuple:
        line_ids = (rng.nullable(rng.randrange(-4, 600)) for _ in range(4))
        return rng.nullable(date(2025, 3, rng.randint(1, 4))), *line_ids

    return {
        LOTS: lots,
        WORKERS: workers,
        CUSTOMERS: customers,
        HARVESTS: harvests,
        DELIVERIES: deliveries,
        SALES: sales,
        TASKS: rng.records(
            200,
            lambda: (
                parent_key(lots),
                parent_key(workers),
                one_of(TASK_DESCRIPTIONS),
                random_date(),
            ),
        ),
        AUDIT_LOG: rng.records(400, make_audit_entry),
        HARVEST_QUEUE: rng.lines(200, make_harvest_line),
        DELIVERY_QUEUE: rng.lines(200, make_delivery_line),
        SALE_QUEUE: rng.lines(200, make_sale_line),
        TASK_QUEUE: rng.lines(100, make_task_line, statements=False),
        ARRIVALS: rng.records(1200, make_arrival),
    }
