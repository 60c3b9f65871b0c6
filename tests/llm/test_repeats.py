"""Tests for byte- and word-level substring deduplication against brute force, and for the data structures they use."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    create_documents_df,
    sorted_rows,
    generate_mixed_corpus,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm import queries, repeats, suffix_array
from tillflow.llm.corpus import select_keyed_texts
from tillflow.llm.frequency import build_frequency_sketch
from tillflow.llm.suffix_array import (
    front_encode,
    merge_runs,
    decode_run,
    remove_repeated_bytes,
)
from tillflow.llm.suffix_tree import (
    SuffixTreeRepeatFinder,
    build_suffix_tree,
    iter_deep_nodes,
    remove_repeated_passages,
)


def brute_force_repeated_spans(
    sequences: Sequence[Sequence], window: int
) -> list[list[tuple[int, int]]]:
    counts = Counter(
        symbols[pos : pos + window]
        for symbols in sequences
        for pos in range(len(symbols) - window + 1)
    )
    spans_by_sequence = []
    for symbols in sequences:
        spans = []
        for pos in range(len(symbols) - window + 1):
            if counts[symbols[pos : pos + window]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + window,
                    )
                )
        spans_by_sequence.append(spans)
    return spans_by_sequence


def remove_spans(symbols: Sequence, spans: Sequence[tuple[int, int]]) -> list:
    removed_positions = {pos for start, end in spans for pos in range(start, end)}
    return [
        symbol for pos, symbol in enumerate(symbols) if pos not in removed_positions
    ]


def make_suffixes(texts: Sequence[bytes]) -> list[tuple]:
    return [(text, b"", index, 0, 0) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    "window, group_bytes", [(400, 2**24), (70, 4000), (9, 2**24), (1, 2**24)]
)
def test_remove_repeated_bytes_matches_brute_force(spark, window, group_bytes):
    rows = generate_mixed_corpus(window)
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (*row, spans, bytes(remove_spans(text, spans)))
        for row, text, spans in zip(
            rows, texts, brute_force_repeated_spans(texts, window)
        )
    ]
    result = remove_repeated_bytes(
        create_documents_df(spark, rows), window, group_bytes
    ).collect()
    assert sorted_rows(
        (r.doc_id, r.text, list(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ) == sorted_rows(expected)


@pytest.mark.parametrize(
    "window, group_bytes", [(35, 2**24), (12, 3000), (3, 2**24), (1, 2**24)]
)
def test_remove_repeated_passages_matches_brute_force(spark, window, group_bytes):
    rows = generate_mixed_corpus(window)
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    expected = [
        (*row, len(words), spans, remove_spans(words, spans))
        for row, words, spans in zip(
            rows, texts, brute_force_repeated_spans(texts, window)
        )
    ]
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window, group_bytes
    ).collect()
    actual = [
        (
            r.doc_id,
            r.text,
            r.n_words,
            list(map(tuple, r.spans)),
            r.kept.encode().split(),
        )
        for r in result
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert all(r.kept == (r.text or "") for r in result if not r.spans)


def test_reports_match_brute_force(spark, small):
    table = pq.read_table(f"{small}/documents.parquet").to_pydict()
    texts = [text.encode() for text in table["text"]]
    tokenized_texts = [tuple(text.split()) for text in texts]
    byte_results = [
        (text, spans, bytes(remove_spans(text, spans)))
        for text, spans in zip(texts, brute_force_repeated_spans(texts, 400))
    ]
    word_results = [
        (words, remove_spans(words, spans))
        for words, spans in zip(
            tokenized_texts, brute_force_repeated_spans(tokenized_texts, 35)
        )
    ]

    assert sorted_rows(queries.repeated_bytes(spark, small)) == sorted_rows(
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (text, spans, kept_bytes) in zip(table["doc_id"], byte_results)
    )
    assert sorted_rows(queries.repeated_passages(spark, small)) == sorted_rows(
        (
            doc_id,
            len(words),
            len(words) - len(kept_words),
            hashlib.sha256(b" ".join(kept_words)).hexdigest(),
        )
        for doc_id, (words, kept_words) in zip(table["doc_id"], word_results)
    )


def test_finds_repeat_across_fragment_boundary_in_long_text(spark):
    words = [f"{i:07d}" for i in range(300_000)]
    docs = create_documents_df(
        spark, [(1, " ".join(words)), (2, "x" + " ".join(words[131_040:131_100]) + "y")]
    )
    assert sorted_rows(
        remove_repeated_bytes(docs).selectExpr("doc_id", "inline(spans)")
    ) == [
        (1, 131_040 * 8, 131_100 * 8 - 1),
        (2, 1, 480),
    ]
    assert sorted_rows(
        remove_repeated_passages(docs).selectExpr("doc_id", "inline(spans)")
    ) == [
        (1, 131_041, 131_099),
        (2, 1, 59),
    ]


def test_oversized_group_is_processed_in_multiple_passes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(
        repeats, "group_count", lambda *_: passes.append(1) or len(passes) ** 4
    )
    rows = generate_mixed_corpus(1)
    expected = brute_force_repeated_spans(
        [tuple((text or "").encode().split()) for _, text in rows], 35
    )
    result = remove_repeated_passages(
        create_documents_df(spark, rows), 35, group_bytes=3000
    ).collect()
    assert len(passes) > 1
    assert sorted_rows(
        (r.doc_id, r.text, list(map(tuple, r.spans))) for r in result
    ) == sorted_rows((*row, spans) for row, spans in zip(rows, expected))


def test_shared_boilerplate_does_not_cause_partition_skew(spark):
    rng = random.Random(3)
    boilerplate = generate_text(rng, 25, 10**6)
    rows = [
        (
            n,
            f"{generate_text(rng, 20, 10**6)} {boilerplate} {generate_text(rng, 20, 10**6)}",
        )
        for n in range(1500)
    ]
    finder = SuffixTreeRepeatFinder(35, 5, 2**24)
    fragments_df = select_keyed_texts(create_documents_df(spark, rows)).selectExpr(
        "id", "text_hash", "0", "text"
    )
    frequencies = build_frequency_sketch(
        fragments_df, lambda texts: finder.symbols(texts).cores
    )
    symbols = finder.symbols([text.encode() for _, text in rows])
    groups = finder.partitioner(fragments_df, frequencies, 20)(
        symbols, finder.anchors(symbols, frequencies)[1]
    )
    assert np.bincount(groups.astype(int)).max() < 2 * len(groups) / 20


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_input_and_conflicting_columns(spark, remove):
    assert remove(create_documents_df(spark, [])).count() == 0
    column_names = ["id", "text_hash", "start", "end", "group", "a.b"]
    (row,) = remove(
        with_conflicting_columns(
            create_documents_df(spark, [(1, "short")]), [*column_names, "spans", "kept"]
        )
    ).collect()
    assert [row[name] for name in column_names] == column_names and row.spans == []


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_merge_runs_yields_sorted_suffixes_with_lcp_lengths(runs):
    merged = list(
        merge_runs([decode_run(front_encode(make_suffixes(run))) for run in runs])
    )
    texts = [suffix[0] for _, suffix in merged]
    assert texts == sorted(text for run in runs for text in run)
    assert [lcp for lcp, _ in merged] == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
    ]


def test_merge_runs_skips_known_common_prefixes(monkeypatch):
    packets = [
        front_encode(
            make_suffixes([b"p" * 300 + b"%04d" % n for n in range(run, 800, 8)])
        )
        for run in range(8)
    ]
    compared_bytes = []

    def common_prefix_spy(first: bytes, second: bytes, known_lcp: int) -> int:
        compared_bytes.append(
            repeats.common_prefix(first, second, known_lcp) - known_lcp
        )
        return compared_bytes[-1] + known_lcp

    monkeypatch.setattr(suffix_array, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs([decode_run(packet) for packet in packets]))) == 800
    assert sum(compared_bytes) < 7 * 300 + 800 * 4


@given(
    st.lists(
        st.lists(st.sampled_from([b"a ", b"ab ", b"b "]), max_size=6).map(tuple),
        max_size=20,
    )
)
def test_suffix_tree_internal_nodes_match_pairwise_longest_common_prefixes(sequences):
    sorted_sequences = sorted(sequences)
    expected = {
        b"".join(os.path.commonprefix(pair))
        for pair in zip(sorted_sequences, sorted_sequences[1:])
    } - {b""}
    nodes = list(
        iter_deep_nodes(
            build_suffix_tree(make_suffixes([b"".join(words) for words in sequences])),
            1,
        )
    )
    assert sorted(node.label for node in nodes) == sorted(expected)
    assert all(
        len(node.leaves)
        == sum(b"".join(words).startswith(node.label) for words in sequences)
        for node in nodes
    )
