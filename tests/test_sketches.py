"""Check that sketch estimates match exact results within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from leafledger.analytics import jobs
from leafledger.schema import DELIVERIES, HARVESTS, LOTS, SALES
from tests.support import add_parquet_file, collect_rows, run_sql, write_input_folder

pytestmark = pytest.mark.parametrize("folder", ["busy", "odd", "empty"], indirect=True)


@pytest.fixture(scope="module")
def busy_folder(tmp_path_factory):
    """Write one year of sales whose customer and amount cardinality far exceeds sketch capacity."""
    rng = random.Random(4)

    def sample_customer_id():
        skewed_id = int(rng.paretovariate(0.4)) % 10**9
        return rng.choice([skewed_id, rng.randrange(10**9)])

    sales = [
        (n, 1, sample_customer_id(), "2024-05-01", rng.randrange(-99, 10**6))
        for n in range(120_000)
    ]
    tables = {LOTS: [(1,)], HARVESTS: [(1, 1)], DELIVERIES: [(1, 1)]}
    folder = write_input_folder(tmp_path_factory.mktemp("busy"), tables)
    for file_index in range(4):
        add_parquet_file(folder, SALES, sales[file_index::4])
    return folder


@pytest.fixture
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def select(sql, folder):
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    amounts_by_year = dict(
        select(
            """SELECT year(fecha_venta), list(monto ORDER BY monto)
               FROM venta WHERE monto IS NOT NULL GROUP BY ALL""",
            folder,
        )
    )
    result = collect_rows(jobs.approx_amount_quantiles(spark, folder))
    assert {year: count for year, count, *_ in result} == {
        y: len(a) for y, a in amounts_by_year.items()
    }
    for year, count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts_by_year[year], estimate) + 1
            max_rank = bisect_right(amounts_by_year[year], estimate)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_approx_distinct_customers_are_within_five_percent(spark, folder):
    customers_by_group = defaultdict(list)
    for location, year, customer_id in select(
        """SELECT nullif(trim(strip_accents(lower(ubicacion))), ''), year(fecha_venta), id_cliente
           FROM venta JOIN entrega USING (id_entrega) JOIN cosecha ON id_cosechas = id_cosecha
           JOIN lote USING (id_lote) WHERE id_cliente IS NOT NULL AND fecha_venta IS NOT NULL""",
        folder,
    ):
        customers_by_group[location, year].append(customer_id)
        customers_by_group[location, None].append(customer_id)
    result = collect_rows(jobs.approx_customers_by_location(spark, folder))
    assert Counter(row[:3] for row in result) == Counter(
        (*k, len(v)) for k, v in customers_by_group.items()
    )
    for location, year, _, estimate in result:
        assert estimate == pytest.approx(
            len(set(customers_by_group[location, year])), rel=0.05
        )


def test_finds_all_heavy_hitters_and_excludes_infrequent_customers(spark, folder):
    sales = select("SELECT year(fecha_venta), id_cliente FROM venta", folder)
    counts = Counter(sale for sale in sales if None not in sale)
    yearly_totals = Counter(year for year, _ in counts.elements())
    result = collect_rows(jobs.approx_heavy_customers(spark, folder))
    heavy_hitters = {
        key for key, count in counts.items() if count * 1000 >= yearly_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in result}
    for year, customer_id, total, estimate in result:
        assert total == yearly_totals[year]
        assert (
            counts[year, customer_id]
            >= total / 2000
            >= abs(estimate - counts[year, customer_id])
        )
