"""Per-stage tests on synthetic documents, and end-to-end tests of the corpus pipeline."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import generate_text, with_conflicting_columns
from tillflow.llm.byte_pairs import BytePairCodec
from tillflow.session import materialize

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def item(spark, tmp_path) -> str:
    text = generate_text(random.Random(9), 20, 10**6)
    spark.createDataFrame([(1, text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return text


def test_each_stage_removes_expected_content(spark, tmp_path, item):
    rng = random.Random(1)
    clean_text, duplicate_text, passage, prefix, suffix, filler = (
        generate_text(rng, 100, 10**6) for _ in range(6)
    )
    texts = {
        1: f" {clean_text}\n",
        2: "12 34",
        3: None,
        4: duplicate_text,
        5: f"{duplicate_text} more",
        6: f"{prefix} {passage}",
        7: f"{passage}\n{suffix}",
        8: f"{filler} {item}",
    }
    rows = [
        (doc_id, text, "xx" if doc_id > 1 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    extra_columns = ["score", "kept", "spans", "contaminated", "others", "a.b"]
    docs = input_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0]], COLUMNS), extra_columns
    )

    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [
        [1, 1, 4, 5, 6, 7, 8],
        [1, 4, 6, 7, 8],
        [1, 4, 6, 7, 8],
        [1, 4, 6, 7],
    ]

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    rows = encoded_df.withColumn(
        "text", BytePairCodec.from_file().decode("token_ids").cast("string")
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {
        1: texts[1],
        4: duplicate_text,
        6: f"{prefix} ",
        7: suffix,
    }
    assert all(
        (row.n_chars, row.lang, [row[name] for name in extra_columns])
        == (len(row.text), "xx", extra_columns)
        for row in rows
    )


def test_unlabelled_corpus_keeps_documents_with_letters(spark):
    docs = spark.createDataFrame(
        [(1, "words", None, None, 5), (2, "123", None, None, 3)], COLUMNS
    )
    assert [
        row.doc_id for row in corpus_pipeline.keep_identified(spark, docs, "").collect()
    ] == [1]


def test_pipeline_handles_empty_input(spark, tmp_path, item):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_retains_most_of_typical_corpus(spark, small):
    n_retained, min_tokens = (
        corpus_pipeline.run(spark, small)
        .agg(F.count_distinct("doc_id"), F.min("n_tokens"))
        .first()
    )
    assert (
        0.7 < n_retained / spark.read.parquet(f"{small}/documents.parquet").count() < 1
        and min_tokens > 0
    )
