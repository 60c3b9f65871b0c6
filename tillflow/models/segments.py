"""Seller segments by k-means over volume, order value and bulk selling."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize

BULK_QUANTITY = 6
_SELLERS_PER_TASK = 200_000
_MIN_TASKS = 8


def segment_sellers(
    sales: DataFrame, segments: int = 5, seed: int = 0, max_steps: int = 50
) -> DataFrame:
    """Each seller's orders, mean order value, share of bulk orders and ``segment``, numbered from 1 by rising volume.

    The starting centres depend on how rows are partitioned, so the partitioning is fixed by the sellers themselves.
    The same sales then give the same segments on any cluster. A fit that uses up its ``max_steps`` gives a
    ``RuntimeWarning``.
    """
    sellers = materialize(
        sales.groupBy("employee_id").agg(
            F.count("*").alias("total_orders"),
            F.avg("sales_amount").alias("aov"),
            (F.count_if(F.col("quantity") >= BULK_QUANTITY) / F.count("*")).alias(
                "bulk_share"
            ),
        )
    )
    traits = [F.log("total_orders"), F.log("aov"), F.col("bulk_share")]
    mean_and_spread = [F.array(F.avg(trait), F.stddev_pop(trait)) for trait in traits]
    count, *moments = sellers.agg(F.count("*"), *mean_and_spread).first()
    if count == 0:
        return sellers.withColumn("segment", F.lit(1))

    standardized = [
        (trait - mean) / spread if spread else F.lit(0.0)
        for trait, (mean, spread) in zip(traits, moments)
    ]
    points = sellers.withColumn("features", array_to_vector(F.array(*standardized)))
    arranged = points.repartition(
        max(_MIN_TASKS, count // _SELLERS_PER_TASK), "employee_id"
    )
    # The default solver fails where there are fewer distinct sellers than segments.
    k_means = KMeans(k=segments, seed=seed, maxIter=max_steps, tol=0.01, solver="row")
    model = k_means.fit(arranged.sortWithinPartitions("employee_id"))
    if model.summary.numIter >= max_steps:
        warnings.warn(
            f"The segments have not converged within {max_steps} steps",
            RuntimeWarning,
            stacklevel=2,
        )

    centres = [tuple(centre) for centre in model.clusterCenters()]
    numbers = [sorted(centres).index(centre) + 1 for centre in centres]
    return model.transform(points).select(
        *sellers.columns, F.lit(numbers)[F.col("prediction")].alias("segment")
    )
