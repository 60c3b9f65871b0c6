"""Deduplication, validation and data quality metrics for sales and expenses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.feeds import EVENT_ORDER, FactFeed
from tillflow.functions.text import normalize_label
from tillflow.operators.latest import latest_per_key


def verdict(feed: FactFeed) -> Column:
    """Return the validation result: true if valid, false if invalid, and null if only the amount is missing."""
    return F.expr(
        " AND ".join(
            [*(f"{name} IS NOT NULL" for name in feed.required), f"{feed.amount} > 0"]
        )
    )


def is_invalid(feed: FactFeed) -> Column:
    """Return a null-safe predicate that is true for invalid rows, including those with a null amount."""
    return ~verdict(feed).eqNullSafe(True)


def failed_rule_names(feed: FactFeed) -> Column:
    """Return the comma-separated names of the validation rules that a row fails."""
    rules = {f"null_{name}": f"{name} IS NULL" for name in feed.required}
    rules |= {
        "null_amount": f"{feed.amount} IS NULL",
        "non_positive_amount": f"{feed.amount} <= 0",
    }
    return F.concat_ws(
        ",",
        *[
            F.when(F.expr(condition), rule_name)
            for rule_name, condition in rules.items()
        ],
    )


def filter_valid_rows(events: DataFrame, feed: FactFeed) -> DataFrame:
    return events.filter(verdict(feed))


def filter_rejected_rows(
    events: DataFrame, feed: FactFeed, include_null_amounts: bool = True
) -> DataFrame:
    """Return invalid rows. Rows that only lack an amount are excluded if ``include_null_amounts`` is false."""
    return events.filter(is_invalid(feed) if include_null_amounts else ~verdict(feed))


def with_normalized_labels(events: DataFrame, feed: FactFeed) -> DataFrame:
    return events.withColumns({name: normalize_label(name) for name in feed.labels})


def get_latest_events(
    events: DataFrame, feed: FactFeed, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Deduplicate to the latest event per non-null key, without validating it."""
    return latest_per_key(events.filter(f"{feed.key} IS NOT NULL"), [feed.key], order)


def get_latest_or_unkeyed_events(
    events: DataFrame, feed: FactFeed, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the latest event per key, plus all events with a null key, which cannot be deduplicated."""
    return get_latest_events(events, feed, order).unionByName(
        events.filter(f"{feed.key} IS NULL")
    )


def get_current_facts(
    events: DataFrame, feed: FactFeed, order: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the latest event per key if it is valid. An invalid correction therefore retracts the prior version."""
    return filter_valid_rows(get_latest_events(events, feed, order), feed)


def quality_aggregates(feed: FactFeed) -> dict[str, Column]:
    """Return aggregates that count input rows, null ids, negative amounts and valid rows in a single pass."""
    return {
        "incoming_records": F.count("*"),
        **{f"null_{name}": F.count_if(F.isnull(name)) for name in feed.required},
        f"negative_{feed.amount}": F.count_if(F.col(feed.amount) < 0),
        "output_records": F.count_if(verdict(feed)),
    }


def compute_quality_metrics(
    events: DataFrame, feed: FactFeed, *group_cols: str
) -> DataFrame:
    """Compute ``quality_aggregates`` per group, or as a single row if no grouping columns are given."""
    return events.groupBy(*group_cols).agg(
        *[expr.alias(name) for name, expr in quality_aggregates(feed).items()]
    )
