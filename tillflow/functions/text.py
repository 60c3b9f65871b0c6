"""String expressions for label normalization and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNLABELLED = "Unlabelled"


def normalize_label(label: Column | str) -> Column:
    """Trim spaces and title-case each space-separated word. Tabs, inner spaces and synonyms are left unchanged."""
    return F.initcap(F.trim(label))


def normalize_label_or_default(label: Column | str, default: str | None) -> Column:
    """Return the normalized label, or ``default`` if the label is null or blank."""
    return F.when(F.trim(label) != "", normalize_label(label)).otherwise(default)


def has_label(label: Column | str, expected: str) -> Column:
    """Check whether a label equals ``expected``, ignoring case and the label's leading and trailing spaces."""
    return F.lower(F.trim(label)) == expected.lower()


def surrogate_key(*columns: str) -> Column:
    """Return the SHA-256 hex digest of the columns, cast to strings and concatenated with ``||``."""
    return F.sha2(
        F.concat_ws("||", *[F.col(name).cast("string") for name in columns]), 256
    )
