"""Project headcount with a Markov chain over regions, assuming one period's transfers, exits and hires repeat."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.history import get_workforce_as_of
from tillflow.session import materialize


def project_headcount(
    changes: DataFrame, start_date: date, end_date: date, periods: int = 12
) -> DataFrame:
    """Return each region's expected headcount from 0 to ``periods`` periods ahead. A period runs from the end of
    ``start_date`` to the end of ``end_date``. Employees without a region are excluded.
    """

    def region_as_of(as_of_date: date, alias: str) -> Column:
        return F.max(
            F.when(F.col("as_of_date") == as_of_date, F.col("region_id"))
        ).alias(alias)

    transition_counts = materialize(
        get_workforce_as_of(changes, [start_date, end_date])
        .groupBy("employee_id")
        .agg(region_as_of(start_date, "source"), region_as_of(end_date, "target"))
        .groupBy("source", "target")
        .count()
    )
    region_totals = (
        transition_counts.selectExpr(
            "stack(2, source, count, 0L, 0L, target, 0L, count, IF(source IS NULL, count, 0L))"
            " AS (region_id, opened, closed, hires)"
        )
        .filter("region_id IS NOT NULL")
        .groupBy("region_id")
        .agg(*[F.sum(name).alias(name) for name in ("opened", "closed", "hires")])
    )

    # Besides the observed transition rates, each region gets a self-loop that adds its hires and carries its
    # projection (``path``) into the next iteration.
    observed_rates = (
        transition_counts.filter("target IS NOT NULL")
        .join(region_totals.selectExpr("region_id AS source", "opened"), "source")
        .selectExpr("source AS region_id", "target", "count / opened AS share")
    )
    self_loops = region_totals.selectExpr(
        "region_id", "region_id AS target", "IF(opened = 0, 1D, 0D) AS share", "hires"
    )
    transitions = materialize(
        self_loops.unionByName(observed_rates, allowMissingColumns=True)
    )

    paths = region_totals.selectExpr("region_id", "array(double(closed)) AS path")
    next_path = F.expr(
        "array_append(max_by(path, hires), sum(hires) + sum(element_at(path, -1) * share)) AS path"
    )
    for _ in range(periods):
        paths = (
            paths.join(transitions, "region_id")
            .groupBy(F.col("target").alias("region_id"))
            .agg(next_path)
        )
    return paths.selectExpr(
        "region_id", "posexplode(path) AS (months_ahead, headcount)"
    ).select("months_ahead", "region_id", "headcount")
