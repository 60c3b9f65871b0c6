"""Predict an expense's type from its amount, its day and whether it belongs to an employee.

The classifier is a back-off histogram: an expense gets the most frequent label of its most specific feature bucket
with enough examples. Training is one count per bucket and label, so it is exact, deterministic and supports any
number of labels.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.clock import instant
from tillflow.feeds import EXPENSES
from tillflow.functions.text import normalize_label_or_default
from tillflow.operators.latest import top_n_per_key
from tillflow.reports.payroll import PAY_DAY
from tillflow.session import materialize

_FALLBACK_BUCKET = "all"


def train_classifier(training_df: DataFrame, min_examples: int = 3) -> DataFrame:
    """Return the most frequent ``label`` for each feature bucket (``cell``).

    The model stays small: positive 64-bit amounts map to fewer than a thousand buckets in total.
    """
    examples = training_df.select(
        F.explode(F.array(*_feature_buckets())).alias("cell"),
        F.col("expense_type").alias("label"),
    )
    top_labels = top_n_per_key(
        examples.groupBy("cell", "label").count(),
        ["cell"],
        [F.desc("count"), F.asc("label")],
        1,
    )
    model = top_labels.filter(
        (F.col("count") >= min_examples) | (F.col("cell") == _FALLBACK_BUCKET)
    )
    return materialize(model.select("cell", "label"))


def predict(expenses: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_type``, which is null only if the model was trained without labels."""
    joined, label_cols = expenses, []
    for level, bucket in enumerate(_feature_buckets()):
        label_cols.append(f"guess_{level}")
        joined = joined.withColumn("cell", bucket).join(
            F.broadcast(model.toDF("cell", label_cols[-1])), "cell", "left"
        )
    return joined.select(
        *expenses.columns, F.coalesce(*label_cols).alias("predicted_type")
    )


def predict_expense_types(expenses: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on the labelled expenses before ``train_cutoff`` and predict a type for all other expenses."""
    is_example = (
        (F.trim("expense_type") != "") & (F.col("event_time") < instant(train_cutoff))
    ).eqNullSafe(True)
    expenses = expenses.withColumns(
        {
            "is_example": is_example,
            "expense_type": normalize_label_or_default("expense_type", None),
        }
    )
    expenses = materialize(expenses.select(*EXPENSES.fields, "is_example"))
    predictions = predict(
        expenses.filter("NOT is_example"),
        train_classifier(expenses.filter("is_example")),
    )
    return predictions.select("expense_id", "expense_type", "predicted_type")


def _feature_buckets() -> list[Column]:
    """Return an expense's feature buckets, from the most specific to the catch-all fallback."""
    log_amount = F.log("expense_amount")
    is_pay_day = F.dayofmonth("event_time").eqNullSafe(PAY_DAY)
    return [
        F.concat_ws("/", F.floor(log_amount * 4), is_pay_day, F.isnull("employee_id")),
        F.concat_ws("/", F.floor(log_amount), is_pay_day),
        F.lit(_FALLBACK_BUCKET),
    ]
