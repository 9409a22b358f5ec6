"""Tests for model accuracy on held-out data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from leafledger.defaults import AS_OF
from leafledger.models import (
    buyers,
    harvest_effects,
    jobs,
    prices,
    task_effects,
    trends,
)
from leafledger.schema import DELIVERIES, HARVESTS, LOTS, SALES, TASKS
from leafledger.sources import Folder, read_tables
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_rows,
    run_sql,
    collect_sorted_rows,
)

ESTIMATES = {
    jobs.harvest_kilos_model: ("predicted_kilos", lambda value: 0 < value < math.inf),
    jobs.monthly_harvest_forecast: (
        "forecast_kilos",
        lambda value: 0 <= value < math.inf,
    ),
    jobs.sale_amount_imputation: (
        "estimated_monto",
        lambda value: 0 < value < math.inf,
    ),
    jobs.customer_churn_model: ("churn_probability", lambda value: 0 <= value <= 1),
    jobs.customer_segments: ("segment", lambda value: value in range(5)),
    jobs.task_effect_on_yield: (
        "yield_change",
        lambda value: value is None or value > -1,
    ),
}


def assert_same_estimates(left, right, *columns):
    left, right = collect_sorted_rows(left, *columns), collect_sorted_rows(
        right, *columns
    )
    assert [row[:-1] for row in left] == [row[:-1] for row in right]
    assert [row[-1] for row in left] == pytest.approx(
        [row[-1] for row in right], rel=1e-9
    )


@pytest.mark.parametrize("job", ESTIMATES, ids=lambda job: job.__name__)
def test_models_handle_edge_cases_and_empty_input(spark, odd_folder, empty_folder, job):
    column, is_valid = ESTIMATES[job]
    edge_case_df = job(spark, odd_folder)
    empty_df = job(spark, empty_folder)
    values = [value for (value,) in collect_rows(edge_case_df, column)]
    assert values and all(map(is_valid, values))
    assert (empty_df.dtypes, empty_df.count()) == (edge_case_df.dtypes, 0)


def test_kilos_model_beats_monthly_median_without_target_leakage(spark, medium_folder):
    result_df = jobs.harvest_kilos_model(spark, medium_folder)
    baseline = run_sql(
        """SELECT id_cosechas,
                  median(kilos_cosechados)
                  FILTER (kilos_cosechados > 0 AND year(fecha_cosecha) < 2025)
                  OVER (PARTITION BY month(fecha_cosecha)) AS usual
           FROM cosecha QUALIFY year(fecha_cosecha) >= 2025""",
        medium_folder,
    ).to_pandas()
    scored = result_df.toPandas()
    assert sorted(scored.id_cosechas) == sorted(baseline.id_cosechas)
    scored = scored.merge(baseline).query("kilos_cosechados > 0")
    errors = (
        scored[["predicted_kilos", "usual"]].sub(scored.kilos_cosechados, axis=0).abs()
    )
    assert errors.predicted_kilos.median() <= 0.85 * errors.usual.median()

    masked_df = (
        Folder(spark, medium_folder)
        .read(HARVESTS)
        .withColumn(
            "kilos_cosechados",
            expr("if(year(fecha_cosecha) < 2025, kilos_cosechados, 1)"),
        )
    )
    refit_df = harvest_effects.predict_kilos(masked_df, date(2025, 1, 1))
    assert_same_estimates(result_df, refit_df, "id_cosechas", "predicted_kilos")


def test_forecast_beats_flat_baseline_without_target_leakage(spark, medium_folder):
    result_df = jobs.monthly_harvest_forecast(spark, medium_folder)
    baseline = run_sql(
        """SELECT trim(strip_accents(lower(ubicacion))) AS place,
                  sum(if(year(fecha_cosecha) = 2024, kilos_cosechados, 0)) / 12 AS flat,
                  sum(if(year(fecha_cosecha) = 2025, kilos_cosechados, 0))::BIGINT AS actual
           FROM cosecha JOIN lote USING (id_lote) WHERE kilos_cosechados > 0 AND place <> ''
           GROUP BY place HAVING year(min(fecha_cosecha)) < 2025""",
        medium_folder,
    ).to_pandas()
    scored = result_df.toPandas().merge(baseline, how="outer")
    assert len(scored) == 12 * len(baseline)
    assert dict(scored.groupby("place").actual_kilos.sum()) == dict(
        zip(baseline.place, baseline.actual)
    )
    errors = (
        scored[["forecast_kilos", "flat"]].sub(scored.actual_kilos, axis=0).abs().sum()
    )
    assert errors["forecast_kilos"] <= 0.75 * errors["flat"]

    harvests_df, lots_df = read_tables(spark, medium_folder, HARVESTS, LOTS)
    train_df = harvests_df.where("year(fecha_cosecha) < 2025")
    refit_df = trends.monthly_harvest_forecast(train_df, lots_df, 2025)
    assert_same_estimates(result_df, refit_df, "place", "mes", "forecast_kilos")


def test_held_out_amounts_are_imputed_accurately_without_target_leakage(
    spark, medium_folder
):
    result_df = jobs.sale_amount_imputation(spark, medium_folder)
    expected = run_sql(
        """SELECT id_ventas, monto IS NOT NULL AS held_out
           FROM venta JOIN entrega USING (id_entrega)
           WHERE kilos_entregados > 0 AND fecha_venta IS NOT NULL
             AND (monto IS NULL OR (monto > 0 AND day(fecha_venta) = 15)) ORDER BY ALL""",
        medium_folder,
    ).to_pylist()
    rows = collect_sorted_rows(result_df)
    assert [row[:2] for row in rows] == [tuple(row.values()) for row in expected]
    errors = [
        abs(estimate / float(amount) - 1)
        for _, held_out, amount, estimate in rows
        if held_out
    ]
    assert len(errors) >= 500 and np.median(errors) <= 0.15

    sales_df, deliveries_df = read_tables(spark, medium_folder, SALES, DELIVERIES)
    masked_df = sales_df.withColumn(
        "monto", expr("if(monto > 0 AND day(fecha_venta) = 15, 1, monto)")
    )
    refit_df = prices.impute_sale_amounts(masked_df, deliveries_df)
    assert_same_estimates(result_df, refit_df, "id_ventas", "estimated_monto")


def test_segments_are_compact_and_numbered_by_spend(spark, medium_folder):
    result_df = jobs.customer_segments(spark, medium_folder)
    assert_matches_sql(
        result_df.drop("segment"),
        """SELECT id_cliente, (DATE '2026-02-28' - max(fecha_venta))::INTEGER AS recency_days,
                  count(*) AS purchases, sum(monto)::DECIMAL(20, 2) AS spend
           FROM venta WHERE id_cliente IS NOT NULL AND monto > 0 AND fecha_venta <= '2026-02-28'
           GROUP BY id_cliente""",
        medium_folder,
    )
    data = np.array(collect_rows(result_df), dtype=float)
    features, labels = np.log1p(data[:, 1:4]), data[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.9
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_identical_customers_form_one_segment(spark):
    sales_df = make_df(
        spark, SALES, *((key, None, key, "2025-01-01", "7.77") for key in range(7))
    )
    assert set(
        collect_rows(buyers.customer_segments(sales_df, AS_OF, seed=1), "segment")
    ) == {(0,)}


def test_churned_customers_score_higher_without_target_leakage(spark, medium_folder):
    result_df = jobs.customer_churn_model(spark, medium_folder)
    assert_matches_sql(
        result_df.drop("churn_probability"),
        """SELECT id_cliente, count(*) FILTER (year(fecha_venta) = 2024) AS purchases_2024,
                  count(*) FILTER (year(fecha_venta) = 2025) = 0 AS churned
           FROM venta WHERE id_cliente IS NOT NULL GROUP BY id_cliente HAVING purchases_2024 > 0""",
        medium_folder,
    )
    scores = result_df.toPandas().groupby("churned").churn_probability.apply(np.array)
    assert np.mean(np.sign(scores[True][:, None] - scores[False]) + 1) / 2 >= 0.65

    train_df = (
        Folder(spark, medium_folder).read(SALES).where("year(fecha_venta) < 2025")
    )
    refit_df = buyers.customer_churn(train_df, 2024)
    assert_same_estimates(result_df, refit_df, "id_cliente", "churn_probability")


def test_churn_probability_is_50_percent_without_prior_years(spark):
    sales_df = make_df(spark, SALES, (1, None, 1, "2024-01-01"))
    assert collect_rows(buyers.customer_churn(sales_df, 2024)) == [(1, 1, True, 0.5)]


def test_task_kind_ignores_suffixes_on_frequent_descriptions(spark):
    texts = ["Poda alta"] * 3 + [
        "PODA  ALTA; ya",
        "póda alta junto al río",
        "Poda baja",
        "",
        None,
    ]
    tasks_df = make_df(
        spark, TASKS, *((key, 1, 1, text) for key, text in enumerate(texts))
    )
    kinds = collect_sorted_rows(
        task_effects.with_task_kind(tasks_df), "id_tarea", "task_kind"
    )
    assert kinds == list(enumerate(["poda alta"] * 5 + ["poda baja"]))


def test_recovers_simulated_task_effect_despite_lot_and_season_confounding(spark):
    rng, start = random.Random(6), date(2020, 1, 1)
    tasks, harvests = [], []
    for lot in range(60):
        fertilizer_days = rng.sample(range(1400), 3)
        # Fencing has no effect, but occurs before peak season and mostly on high-yield lots.
        fencing_days = [365 * year + 55 for year in range(4) if rng.random() < lot / 80]
        tasks += [
            (lot, None, "Abonado", start + timedelta(day))
            for day in fertilizer_days + fertilizer_days[:1]
        ]
        tasks += [(lot, None, "Cerco", start + timedelta(day)) for day in fencing_days]
        # Half of the lots are harvested mostly early in the year, and the others mostly late.
        for day in rng.sample(range(1460), 230):
            harvest_date = start + timedelta(day)
            if (harvest_date.month <= 6) == (lot % 2 == 0) and rng.random() < 0.7:
                continue
            kilos = (1000 + 50 * lot) * (2 if harvest_date.month in (3, 4, 5) else 1)
            kilos *= (
                1.2
                if any(0 < day - task_day <= 90 for task_day in fertilizer_days)
                else 1
            )
            harvests.append(
                (lot, None, harvest_date, int(kilos * rng.lognormvariate(0, 0.1)))
            )
    effects_df = task_effects.task_effect_on_yield(
        make_df(spark, TASKS, *((key, *task) for key, task in enumerate(tasks))),
        make_df(
            spark, HARVESTS, *((key, *harvest) for key, harvest in enumerate(harvests))
        ),
        make_df(spark, LOTS, *((lot, None, 10) for lot in range(60))),
    )
    fertilizer_days, fencing_days = effects_df.orderBy("task_kind").collect()
    assert fertilizer_days.yield_change == pytest.approx(0.2, abs=0.015)
    assert (
        0.15
        < fertilizer_days.change_low
        < fertilizer_days.yield_change
        < fertilizer_days.change_high
        < 0.25
    )
    assert -0.04 < fencing_days.change_low < 0 < fencing_days.change_high < 0.04


@pytest.mark.parametrize("growth", [1.4, 0.6])
def test_forecast_extrapolates_trend_despite_missing_months(spark, growth):
    months = [(year, month) for year in range(2016, 2026) for month in range(1, 13)][7:]
    harvests = [
        (
            lot,
            None,
            date(year, month, 3),
            int((9000 + 90 * month) * growth ** (year - 2020)),
        )
        for lot in range(20)
        for year, month in months
        if (year, month > 4) != (2018, True)
    ]
    forecast_df = trends.monthly_harvest_forecast(
        make_df(
            spark, HARVESTS, *((key, *harvest) for key, harvest in enumerate(harvests))
        ),
        make_df(spark, LOTS, *((lot, None, 1, f"place {lot}") for lot in range(20))),
        2025,
    )
    actual, predicted = zip(
        *collect_rows(forecast_df, "actual_kilos", "forecast_kilos")
    )
    assert predicted == pytest.approx(actual, rel=0.03)


def test_imputation_learns_customer_price_levels_despite_outliers(spark):
    sales = []
    for key in range(1200):
        customer, day = key % 30, 15 if key < 600 else 10
        outlier_factor = 10 if day == 10 and key % 29 == 0 else 1
        sales.append(
            (
                key,
                key,
                customer,
                date(2024, 3, day),
                500 * 2 ** (customer % 3) * outlier_factor,
            )
        )
    deliveries_df = make_df(
        spark, DELIVERIES, *((key, None, None, 100) for key in range(1200))
    )
    estimates = prices.impute_sale_amounts(
        make_df(spark, SALES, *sales), deliveries_df
    ).collect()
    assert len(estimates) == 600
    assert (
        max(abs(row.estimated_monto / float(row.monto) - 1) for row in estimates) < 0.02
    )


def test_field_trial_detects_positive_and_negative_task_effects(spark, medium_folder):
    effects = jobs.trial_task_effects(spark, medium_folder).dropna().collect()
    assert any(row.change_low > 0 for row in effects)
    assert any(row.change_high < 0 for row in effects)
