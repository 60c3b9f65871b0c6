"""Helpers for processing documents in size-bounded chunks and joining the results back to the input rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.lookup import lookup_join
from tillflow.session import configure_session

Item = TypeVar("Item")

CHUNK_BYTES = 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_text_session(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings and cap Arrow batch bytes, so batches stay small even with long texts."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 * CHUNK_BYTES))
    return configure_session(spark)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return configure_text_session(spark).read.parquet(f"{folder}/{table}.parquet")


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def row_key() -> dict[str, Column]:
    """Return a non-null composite key of id and text hash. Documents with the same id and text share a key."""
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "text_hash": F.xxhash64(to_utf8_bytes()),
    }


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``row_key`` columns and the binary ``text`` of every document."""
    return docs_df.select(
        *[expr.alias(name) for name, expr in row_key().items()],
        to_utf8_bytes().alias("text"),
    )


def non_text_columns_struct(docs_df: DataFrame) -> Column:
    """Pack all columns except ``text`` into a struct, quoting their names to handle special characters."""
    return F.struct(
        *[
            F.col(f"`{name.replace('`', '``')}`")
            for name in docs_df.drop("text").columns
        ]
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def left_join_results(
    df: DataFrame, results_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``results_df``, which must have at most one row per key. Its columns are null for unmatched rows.

    ``join_keys`` maps key columns of ``results_df`` to expressions over ``df``.
    """
    temp_names = {name: temp_column_name() for name in join_keys}
    result_cols = [name for name in results_df.columns if name not in join_keys]
    keyed_df = df.withColumns(
        {temp_names[name]: expr for name, expr in join_keys.items()}
    ).drop(*result_cols)
    return lookup_join(
        keyed_df, results_df.withColumnsRenamed(temp_names), list(temp_names.values())
    ).drop(*temp_names.values())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column. Using ``explode`` stops a downstream filter from re-evaluating it."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, F.explode(F.array(struct)))
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def chunk_by_size(
    items: Iterable[Item],
    size_fn: Callable[[Item], int] = len,
    limit: int = CHUNK_BYTES,
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each chunk once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item) + 32
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def iter_column_chunks(
    rows: Iterable[tuple], limit: int = CHUNK_BYTES
) -> Iterator[tuple[Sequence, ...]]:
    """Yield columnar chunks of about ``limit`` bytes of text. The text must be the last field of each row."""
    return (
        tuple(zip(*chunk))
        for chunk in chunk_by_size(rows, lambda row: len(row[-1]), limit)
    )


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )
