"""Customer segmentation and churn prediction models."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    datediff,
    exp,
    get,
    lit,
    log1p,
    make_date,
    stddev_pop,
    zeroifnull,
)

from leafledger.functions.nulls import all_not_null
from leafledger.operators.lineage import materialize


def customer_segments(
    sales: DataFrame, as_of: date, seed: int, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on standardised log recency, frequency and spend (RFM).

    Segments are numbered from 0 by ascending centroid spend, so the last holds the top spenders.
    """
    log_features = [log1p(name) for name in ("recency_days", "purchases", "spend")]
    customers = materialize(
        sales.filter("id_cliente IS NOT NULL AND monto > 0")
        .filter(col("fecha_venta") <= as_of)
        .groupBy("id_cliente")
        .agg(
            datediff(lit(as_of), F.max("fecha_venta")).alias("recency_days"),
            F.count("*").alias("purchases"),
            F.sum("monto").alias("spend"),
        )
    )
    moments = (
        F.count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    )
    count, means, stddevs = customers.agg(*moments).first()
    if count == 0:
        return customers.withColumn("segment", lit(0))
    scaled = [
        (x - mean) / (stddev or 1.0)
        for x, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit(features_df)
    cluster_spends = [
        (centre[-1], cluster) for cluster, centre in enumerate(model.clusterCenters())
    ]
    ranks = [sorted(cluster_spends).index(spend) for spend in cluster_spends]
    segment = get(lit(ranks), "prediction")
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )


def customer_churn(sales: DataFrame, year: int) -> DataFrame:
    """Return the churn probability and actual outcome for each customer active in ``year``.

    Churn means no purchases in the following year. A logistic regression is trained on year-end
    customer snapshots from all earlier years. Sales after ``year`` are used only for the outcome.
    """
    snapshots = materialize(_build_year_end_snapshots(sales))
    probability = _fit_churn_model(snapshots.filter(col("anio") < year))
    return snapshots.filter(col("anio") == year).select(
        "id_cliente",
        col("purchases").alias(f"purchases_{year}"),
        "churned",
        probability.alias("churn_probability"),
    )


def _fit_churn_model(examples: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over ``features``."""
    count, churned_count = examples.agg(F.count("*"), count_if("churned")).first()
    if not 0 < churned_count < count:
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        return lit((churned_count + 1) / (count + 2))
    training = examples.withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("churned").cast("double"),
        }
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = (get("features", index) * weight for index, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _build_year_end_snapshots(sales: DataFrame) -> DataFrame:
    """Build point-in-time ``features`` and the ``churned`` label per customer and active year."""
    window = Window.partitionBy("id_cliente").orderBy("anio")
    year_end = make_date("anio", lit(12), lit(31))
    recency_days = datediff(year_end, "last_sale")
    tenure_days = datediff(year_end, F.min("first_sale").over(window)) + 1
    # A month of inactivity is a stronger churn signal for a weekly buyer than for a yearly one.
    purchases_overdue = recency_days * F.sum("purchases").over(window) / tenure_days
    features = [
        col("purchases"),
        zeroifnull(F.sum("purchases").over(window.rangeBetween(-1, -1))),
        recency_days,
        tenure_days,
        purchases_overdue,
    ]
    return (
        sales.filter(all_not_null("id_cliente", "fecha_venta"))
        .groupBy("id_cliente", F.year("fecha_venta").alias("anio"))
        .agg(
            F.count("*").alias("purchases"),
            F.min("fecha_venta").alias("first_sale"),
            F.max("fecha_venta").alias("last_sale"),
        )
        .select(
            "id_cliente",
            "anio",
            "purchases",
            array(*map(log1p, features)).alias("features"),
            (F.count("*").over(window.rangeBetween(1, 1)) == 0).alias("churned"),
        )
    )
