"""Employee attrition risk: a constant-hazard model of exits by tenure, salary and department.

Each employee state is an at-risk spell that either ends in an exit or is censored. Spark aggregates exposure and exits
by department, tenure bucket and salary bucket. The coefficients are fitted on the buckets, which are log-scaled and so
number under 20,000. A lookup table then gives each department a factor for its observed versus predicted exits.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.clock import instant
from tillflow.functions.dates import DAY
from tillflow.models.poisson import fit_poisson_regression
from tillflow.operators import history
from tillflow.operators.lookup import lookup_join
from tillflow.session import materialize

_COVARIATES = ("service", "pay")
_RIDGE_PENALTY = 4.0
# Pseudo-count added to both observed and expected exits, shrinking small departments towards the company-wide rate.
_PRIOR_EXITS = 4
# Decimal sums are deterministic regardless of the order in which tasks aggregate them.
_EXACT_DECIMAL_TYPE = "decimal(28,12)"


@dataclass(frozen=True)
class HazardModel:
    """Log-linear model of the daily exit rate: an intercept (``level``) plus a slope for each centred covariate."""

    level: float
    centres: list[float]
    slopes: list[float]

    def daily_rate(self) -> Column:
        log_rate = F.lit(self.level)
        for name, centre, slope in zip(_COVARIATES, self.centres, self.slopes):
            log_rate += F.coalesce(F.col(name) - centre, F.lit(0.0)) * slope
        return F.exp(log_rate)


def aggregate_exposure(changes: DataFrame, censor_time: datetime) -> DataFrame:
    """Sum ``days`` at risk and ``exits`` by covariate bucket and department, censoring open spells at ``censor_time``."""
    seconds = (
        F.unix_seconds(F.coalesce("valid_to", F.lit(censor_time)))
        - F.unix_seconds("event_time")
        + 1
    )
    days = F.sum(seconds.cast("decimal(20,0)")).cast("double") / DAY.total_seconds()
    return (
        history.with_scd2_columns(history.derive_employee_states(changes))
        .filter("operation != 'D'")
        .withColumns(_feature_buckets(F.col("event_time")))
        .groupBy(*_COVARIATES, "team")
        .agg(days.alias("days"), F.count_if("is_del").alias("exits"))
    )


def fit_hazard_model(exposure_df: DataFrame) -> HazardModel:
    buckets = (
        exposure_df.groupBy(*_COVARIATES)
        .agg(F.sum(F.col("days").cast(_EXACT_DECIMAL_TYPE)), F.sum("exits"))
        .collect()
    )
    data = np.array(buckets, dtype=float).reshape(-1, len(_COVARIATES) + 2)
    *covariates, exposure, exits = data[np.lexsort(data.T)].T

    centres = [
        float(np.nansum(x * exposure) / (exposure[~np.isnan(x)].sum() or 1))
        for x in covariates
    ]
    centred = [np.nan_to_num(x - centre) for x, centre in zip(covariates, centres)]
    design = np.column_stack([np.ones(len(data)), *centred])
    intercept, *slopes = fit_poisson_regression(
        design, exposure, design.T @ exits, _RIDGE_PENALTY
    ).tolist()
    return HazardModel(intercept, centres, slopes)


def compute_department_factors(exposure_df: DataFrame, model: HazardModel) -> DataFrame:
    """Return a ``factor`` for each ``team``: its smoothed ratio of observed to expected exits."""
    expected = F.sum(
        (F.col("days") * model.daily_rate()).cast(_EXACT_DECIMAL_TYPE)
    ).cast("double")
    return exposure_df.groupBy("team").agg(
        ((F.sum("exits") + _PRIOR_EXITS) / (expected + _PRIOR_EXITS)).alias("factor")
    )


def score_attrition(
    changes: DataFrame, as_of: datetime, horizon: timedelta = 42 * DAY
) -> DataFrame:
    """Score the attrition ``risk`` of each employee active at ``as_of``, training only on earlier changes.

    ``has_left`` records whether the employee actually left within ``horizon``.
    """
    as_of = instant(as_of)
    event_time = F.col("event_time")
    past_changes = changes.filter(event_time < as_of)
    leavers = (
        history.filter_valid_changes(changes)
        .filter(
            (F.col("operation") == "D")
            & (event_time >= as_of)
            & (event_time < as_of + horizon)
        )
        .selectExpr("employee_id", "true AS has_left")
        .distinct()
    )
    exposure_df = materialize(aggregate_exposure(past_changes, as_of))
    model = fit_hazard_model(exposure_df)
    active_employees = history.get_active_employees(past_changes).withColumns(
        _feature_buckets(F.lit(as_of))
    )
    risk = -F.expm1(
        -model.daily_rate() * F.coalesce("factor", F.lit(1.0)) * (horizon / DAY)
    )
    scored = lookup_join(
        active_employees, compute_department_factors(exposure_df, model), ["team"]
    ).select("employee_id", risk.alias("risk"))
    return lookup_join(scored, leavers, ["employee_id"]).fillna(False, ["has_left"])


def _feature_buckets(as_of: Column) -> dict[str, Column]:
    """Return log-scaled tenure and salary buckets (null if unknown) and the normalized department name."""
    tenure_days = F.datediff(as_of, "joining_date")
    return {
        "service": F.floor(
            F.log2(F.when(tenure_days < 0, 0).otherwise(tenure_days) + 16) * 2
        ),
        "pay": F.floor(F.log2("salary") * 4),
        "team": F.coalesce(F.lower(F.trim("department")), F.lit("")),
    }
