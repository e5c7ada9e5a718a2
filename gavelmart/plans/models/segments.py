"""K-means segmentation of stores by department sales mix."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from gavelmart.functions.numbers import safe_ratio
from gavelmart.schemas import MONEY_TOTAL
from gavelmart.session import run_concurrently
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Warehouse

# Centroid movement below this is only floating-point noise from a different summation order.
_CONVERGENCE_TOLERANCE = 1e-12


def segment_stores(
    sales: DataFrame,
    output_dir: str,
    segments: int = 4,
    restarts: int = 4,
    max_iterations: int = 10_000,
) -> DataFrame:
    """Cluster the stores with positive total sales by each department's share of those sales.

    Publishes `store_segments` and `segment_centres`, and returns the former. K-means can end in a
    poor local optimum, so it runs with several seeds and the lowest-cost model is kept. Raises
    `RuntimeError`, and publishes nothing, if any run hasn't converged after `max_iterations`.
    """
    spark = sales.sparkSession
    profiles = materialize(_build_store_profiles(sales))
    profiles = profiles.withColumn("features", array_to_vector(col("mix.share")))
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", lit(1))
    else:
        fit_tasks = (
            partial(_fit_kmeans, profiles, segments, seed, max_iterations)
            for seed in range(restarts)
        )
        model = min(
            run_concurrently(spark, fit_tasks), key=lambda m: m.summary.trainingCost
        )
        assignments = model.transform(profiles).withColumn(
            "segment", col("prediction") + 1
        )
    centroids = (
        assignments.select("segment", inline("mix"))
        .groupBy("segment", "dept")
        .agg(avg("share").alias("share"))
    )
    warehouse = Warehouse(spark, output_dir)
    with warehouse.change() as txn:
        txn.replace(
            "store_segments", assignments.select("store", "total_sales", "segment")
        )
        txn.replace("segment_centres", centroids)
    return warehouse.read("store_segments")


def _build_store_profiles(sales: DataFrame) -> DataFrame:
    """Build each store's `mix` array, with a sales share for each of the chain's few departments."""
    dept_totals = sales.groupBy("store", "dept").agg(
        F.sum("weeklysales").alias("sales")
    )
    departments = sales.select("dept").distinct().agg(sort_array(collect_list("dept")))
    store_totals = dept_totals.groupBy("store").agg(
        F.sum("sales").cast(MONEY_TOTAL).alias("total_sales"),
        map_from_entries(collect_list(struct("dept", "sales"))).alias("by_dept"),
    )

    def dept_share_struct(dept: Column) -> Column:
        share = safe_ratio(try_element_at("by_dept", dept), col("total_sales"))
        return struct(dept.alias("dept"), zeroifnull(share).alias("share"))

    return (
        store_totals.where(col("total_sales") > 0)
        .withColumn("departments", departments.scalar())
        .select(
            "store",
            "total_sales",
            transform("departments", dept_share_struct).alias("mix"),
        )
    )


def _fit_kmeans(
    profiles: DataFrame, segments: int, seed: int, max_iterations: int
) -> KMeansModel:
    """Run k-means to full convergence, so every store is nearest to its own segment's centroid."""
    kmeans = KMeans(
        k=segments, seed=seed, initSteps=segments, tol=_CONVERGENCE_TOLERANCE
    )
    model = kmeans.setMaxIter(max_iterations + 1).fit(profiles)
    if model.summary.numIter > max_iterations:
        raise RuntimeError(
            f"the segments did not settle within {max_iterations} iterations"
        )
    return model
