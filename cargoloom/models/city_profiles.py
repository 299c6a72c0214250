"""Cluster customer cities into service profiles with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.numbers import finite, percent
from cargoloom.session import cut_lineage, run_concurrently

FEATURE_COLUMNS = ("avg_delivery_days", "delayed_pct", "avg_sales")

# A standard deviation below this fraction of the mean is floating-point noise, so the feature is treated as constant.
_EPSILON = 1e-12


def cluster_cities(
    shipments: DataFrame, num_clusters: int = 5, min_rows: int = 5, num_inits: int = 3
) -> DataFrame:
    """Return the FEATURE_COLUMNS and cluster_id of each city with at least `min_rows` lines.

    Features are standardized and cities are weighted equally. Because k-means can converge to a poor local
    optimum, several initializations run concurrently and the model with the lowest training cost is used.
    """
    cities = cut_lineage(
        shipments.withColumn("sales", finite("sales"))
        .dropna(subset=["customer_city", "days_for_shipping_real", "sales"])
        .groupBy(F.col("customer_city").alias("city_name"))
        .agg(
            F.avg("days_for_shipping_real").alias("avg_delivery_days"),
            percent(F.count_if(m.is_late()), F.count("*")).alias("delayed_pct"),
            F.avg("sales").alias("avg_sales"),
            m.row_count("lines"),
        )
        .filter(F.col("lines") >= min_rows)
        .drop("lines")
    )
    feature_stats = cities.selectExpr(
        *[f"struct(avg({name}), stddev_pop({name}))" for name in FEATURE_COLUMNS]
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if stddev and stddev > _EPSILON * abs(mean)
    ]
    if not z_scores:
        return cities.withColumn("cluster_id", F.lit(0))
    features_df = cities.withColumn("features", array_to_vector(F.array(*z_scores)))
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
        )
        for seed in range(num_inits)
    ]
    models = run_concurrently(
        shipments.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return the city count and the means of the FEATURE_COLUMNS for each cluster."""
    return clustered.groupBy("cluster_id").agg(
        m.row_count("cities"), *[F.avg(name).alias(name) for name in FEATURE_COLUMNS]
    )
