"""Turn raw documents into training token ids: language filtering, deduplication, decontamination and tokenization.

Every stage takes the Spark session, the previous stage's output and the dataset directory. All stages except the last
preserve the input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.byte_pairs import BytePairCodec
from tillflow.llm.corpus import (
    non_text_columns_struct,
    configure_text_session,
    read_table,
)
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.jaccard_join import drop_near_duplicates
from tillflow.llm.language import fit_language_identifier, has_letter
from tillflow.llm.suffix_tree import remove_repeated_passages
from tillflow.session import materialize

MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or have no language covering at least half of their words.

    The model is trained on documents with a ``lang`` label, and missing labels are filled with its predictions. If no
    document is labelled, there is no training data, so every document containing a letter is kept.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(has_letter())
    identified_df = identifier.identify(_pack_passthrough_columns(docs)).filter(
        F.col("score") >= MIN_LANGUAGE_SHARE
    )
    return _restore_columns(
        identified_df, docs, lang=F.coalesce("others.lang", "lang_pred")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the lowest-id row of each cluster."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 35-word passage that occurs more than once, and drop documents that become blank as a result."""
    deduplicated_df = remove_repeated_passages(
        _pack_passthrough_columns(docs), min_words=35
    )
    is_unchanged = F.size("spans") == 0
    return _restore_columns(
        deduplicated_df.filter(is_unchanged | F.col("kept").rlike(r"\S")),
        docs,
        text=F.when(is_unchanged, F.col("text")).otherwise(F.col("kept")),
        n_chars=F.when(is_unchanged, F.col("others.n_chars")).otherwise(
            F.length("kept")
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the dataset's ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter("NOT contaminated"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and the token count ``n_tokens``. A null text produces no tokens."""
    configure_text_session(spark)
    encoded_df = docs.withColumn(
        "token_ids", BytePairCodec.from_file().encode("text")
    ).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_identified),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack all non-text columns into the ``others`` struct so an operator's output columns cannot overwrite them."""
    return docs.select("doc_id", "text", non_text_columns_struct(docs).alias("others"))


def _restore_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the columns of ``docs`` from ``packed_df``, applying any ``overrides``."""
    column_exprs = {"text": F.col("text")} | overrides
    return packed_df.select(
        *[
            column_exprs.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )
