"""Tests for benchmark decontamination, using brute-force alignment as the reference. Benchmark items are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    sorted_rows,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm import decontamination
from tillflow.llm.decontamination import SpacedSeeds, find_contamination
from tillflow.llm.queries import benchmark_overlaps


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def find_overlap_positions(text: str | None, item: str | None) -> set[int]:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").casefold()) for value in (text, item)
    )
    window, max_mismatches = (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
    return {
        pos
        for doc_start in range(len(doc_words) - window + 1 if window >= 7 else 0)
        for item_start in range(len(item_words) - window + 1)
        if sum(
            a != b
            for a, b in zip(
                doc_words[doc_start : doc_start + window],
                item_words[item_start : item_start + window],
            )
        )
        <= max_mismatches
        for pos in range(doc_start, doc_start + window)
    }


def brute_force_contamination(rows, items) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        overlaps = {
            item_id: positions
            for item_id, item in items
            if (positions := find_overlap_positions(text, item))
        }
        expected.append(
            (
                doc_id,
                text,
                bool(overlaps),
                sorted(overlaps.keys() - {None}),
                len(set().union(*overlaps.values())),
            )
        )
    return sorted_rows(expected)


@pytest.mark.parametrize("filter_bits, few", [(28, 32), (6, 32), (28, 0)])
def test_overlaps_match_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_bits, few
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
    rng = random.Random(filter_bits)
    items = [
        generate_text(rng, length, 5000) for length in (6, 7, 8, 12, 13, 14, 20, 30)
    ]
    edited_items = [
        apply_random_edits(rng, item, n_edits)
        for item in items
        for n_edits in (0, 1, 1, 2, 2, 3, 4)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 9))} {edited_item.upper()}, {generate_text(rng, rng.randint(0, 9))}"
        for edited_item in edited_items
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (0, items[4]),
        (0, items[4]),
        (None, " ".join(items)),
    ]
    benchmark_rows = [*enumerate(items), (3, items[3]), (20, None), (21, "")]
    flagged_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, benchmark_rows),
        few=few,
    )
    assert sorted_rows(flagged_df) == brute_force_contamination(rows, benchmark_rows)


def test_frequent_template_seeds_use_lookup_instead_of_pairwise_verification(
    spark, monkeypatch
):
    rng = random.Random(2)
    templates = [
        "which of the following is not an example of",
        "read the text below and then pick the one best answer",
    ]

    def pad_with_random_words(text: str) -> str:
        return f"{generate_text(rng, rng.randint(0, 4), 9)} {text} {generate_text(rng, rng.randint(0, 6), 9)}"

    benchmark_rows = [
        *enumerate(pad_with_random_words(template) for template in templates * 30),
        (None, pad_with_random_words(templates[0])),
    ]
    edited_items = [
        apply_random_edits(rng, item, rng.randint(0, 2)) for _, item in benchmark_rows
    ]
    rows = list(enumerate(map(pad_with_random_words, templates * 15 + edited_items)))

    original_verified = decontamination._verified
    seed_counts = []

    def verified_spy(doc_seeds, test_seeds, seeds):
        seed_counts.extend(
            row["count"] for row in test_seeds.groupBy("seed").count().collect()
        )
        return original_verified(doc_seeds, test_seeds, seeds)

    monkeypatch.setattr(decontamination, "_verified", verified_spy)
    flagged_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, benchmark_rows),
        few=3,
    )
    assert sorted_rows(flagged_df) == brute_force_contamination(rows, benchmark_rows)
    assert max(seed_counts) == 3


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    words = [f"q{pos}" for pos in range(13)]
    substitutions = [
        {first, second} for first in range(13) for second in range(first)
    ] + [{0, 1, 2}, {10, 11, 12}]
    rows = [
        (
            len(positions),
            " ".join(
                "x" if pos in positions else word for pos, word in enumerate(words)
            ),
        )
        for positions in substitutions
    ]
    flagged_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(None, " ".join(words))]),
    )
    assert sorted_rows(
        flagged_df.select("doc_id", "contaminated", "item_ids").distinct()
    ) == [(2, True, []), (3, False, [])]


def test_handles_empty_input_long_texts_and_conflicting_columns(spark):
    item = generate_text(random.Random(0), 20, 10**6)
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "filler " * 400_000 + item)]),
        ["seed", "id", "contaminated", "a.b"],
    )
    row = find_contamination(docs, create_benchmark_df(spark, [(7, item)])).first()
    assert (row.seed, row.id, row.contaminated, row.item_ids) == (
        "seed",
        "id",
        True,
        [7],
    )
    assert (
        not find_contamination(docs, create_benchmark_df(spark, []))
        .first()
        .contaminated
    )
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(7, item)])
        ).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))


def test_report_flags_all_exact_matches_and_few_documents_overall(spark, medium):
    items = pq.read_table(f"{medium}/benchmark.parquet")["text"].to_pylist()
    table = pq.read_table(f"{medium}/documents.parquet").to_pydict()
    exact_match_ids = {
        doc_id
        for doc_id, text in zip(table["doc_id"], table["text"])
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_overlaps(spark, medium).filter("contaminated").collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < len(table["doc_id"]) / 10
    )
