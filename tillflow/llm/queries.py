"""Predefined reports for the corpus operators. Each takes a SparkSession and a folder of ``<table>.parquet`` tables.

When an operator returns texts or token ids, the report outputs their lengths and digests so runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.byte_pairs import BytePairCodec
from tillflow.llm.chat import format_chats
from tillflow.llm.corpus import read_table
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.jaccard_join import near_duplicate_classes
from tillflow.llm.language import fit_language_identifier
from tillflow.llm.licenses import scan_licenses
from tillflow.llm.spot_signatures import similar_document_classes
from tillflow.llm.suffix_array import remove_repeated_bytes
from tillflow.llm.suffix_tree import remove_repeated_passages
from tillflow.llm.urls import ALLOW, BLOCK, filter_urls, create_rules_df

# URL filter rules for the crawl, as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def spot_signature_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose spot signatures are at least 80% similar."""
    clusters_df = similar_document_classes(read_table(spark, folder, "documents"))
    return clusters_df.select("doc_id", "component_id", "component_size")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    codec = BytePairCodec.from_file(folder=tokenizer_folder)
    encoded_df = read_table(spark, folder, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and the ids of the matching sentences."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "license", "licenses", "sentence_ids"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from model training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_held_out)
    identifier = fit_language_identifier(
        docs.filter("NOT held_out").select("text", "lang")
    )
    return identifier.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "segments"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing duplicate substrings of at least 400 bytes."""
    return remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_bytes=400
    ).select(
        "doc_id",
        (F.length("kept") + _total_span_length()).alias("n_bytes"),
        _total_span_length().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    clusters_df = near_duplicate_classes(
        read_table(spark, folder, "documents"), words=3, threshold=0.9
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "component_size")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics for removing duplicate passages of at least 35 words."""
    normalized_text = F.trim(
        F.regexp_replace("kept", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=35
    ).select(
        "doc_id",
        "n_words",
        _total_span_length().alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict, based on ``URL_RULES`` and the aliases of blocked URLs."""
    verdicts_df = filter_urls(
        read_table(spark, folder, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text and report the edits needed to fix its roles."""
    return format_chats(read_table(spark, folder, "conversations"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark text and list the matching benchmark items."""
    flagged_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "item_ids", "n_overlap_words")


def _total_span_length() -> Column:
    return F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
