"""Customer segmentation by k-means clustering of booking behaviour, rather than fixed rank thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from wayhouse.functions.money import AMOUNT_TYPE
from wayhouse.functions.nulls import all_not_null
from wayhouse.models.bookings import FLIGHTS, HOTEL_STAYS, read_bookings
from wayhouse.session import in_parallel, materialize
from wayhouse.sources.inputs import SourceLike

FEATURE_COLUMNS = ("flights", "stays", "spend")
# k-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 50
CONVERGENCE_TOLERANCE = 0.005


def customer_clusters(
    spark: SparkSession, source: SourceLike, *, clusters: int = 5
) -> DataFrame:
    """Return each customer's flights, stays, spend and k-means cluster, numbered from 0 by ascending spend.

    Features are log-transformed and standardised so that neither the scale of spend nor high-volume
    customers such as agencies dominate.
    """
    customers = (
        read_bookings(spark, source)
        .filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            count_if(col("product") == FLIGHTS.product).alias("flights"),
            count_if(col("product") == HOTEL_STAYS.product).alias("stays"),
            greatest(F.sum("price"), lit(0)).cast(AMOUNT_TYPE).alias("spend"),
        )
    )
    customers = materialize(customers, "customer-measures")
    stats = customers.agg(
        *(array(avg(log1p(name)), stddev_pop(log1p(name))) for name in FEATURE_COLUMNS)
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("cluster_id", lit(0))
    scaled_columns = {
        f"scaled_{name}": (log1p(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    }
    features_df = VectorAssembler(
        inputCols=list(scaled_columns), outputCol="features"
    ).transform(customers.withColumns(scaled_columns))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE
        ).fit(features_df)

    model = min(
        in_parallel(spark, fit, SEEDS),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster][::-1])
    )
    cluster_id = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, cluster_id.cast("int").alias("cluster_id")
    )
