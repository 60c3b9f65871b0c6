"""Check the shingle join and SpotSigs fingerprints against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    Document,
    create_documents_df,
    apply_random_edits,
    sorted_rows,
    generate_mixed_corpus,
    generate_text,
    with_conflicting_columns,
)
from tillflow.llm import queries
from tillflow.llm.jaccard_join import (
    OverlapCalculator,
    ShingleJoin,
    SkippingIndex,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillflow.llm.spot_signatures import (
    SignatureJoin,
    SpotSignatures,
    multiset_jaccard,
    pruned_overlap,
    similar_document_classes,
)

SIGNATURES = SpotSignatures("w1 w2 w3 w4")


def make_shingle_set(text: str | None, shingle_size: int) -> set:
    words = tuple((text or "").encode().lower().split())
    return {
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def make_spot_signature_set(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    stopwords = SIGNATURES.common_words.split()
    chains = [
        (word, *[w for w in words[i:] if w not in stopwords][:2])
        for i, word in enumerate(words)
        if word in stopwords
    ]
    counts = Counter([chain for chain in chains if len(chain) > 1] or words)
    return {
        (signature, occurrence)
        for signature, count in counts.items()
        for occurrence in range(count)
    }


def brute_force_components(sets: Sequence[set], threshold: Fraction) -> list[set[int]]:
    components = [{i} for i in range(len(sets))]
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            overlap = len(left & right)
            if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components


def summarize_components(
    rows: Sequence[Document], sets: Sequence[set], threshold: float
) -> list[tuple]:
    components = brute_force_components(sets, Fraction(str(threshold)))
    return [
        (
            min({rows[member][0] for member in component} - {None}, default=None),
            len(component),
        )
        for component in components
    ]


@pytest.mark.parametrize(
    "words, threshold, block_size",
    [(3, 0.9, 256), (5, 0.8, 2), (1, 0.5, 8), (2, 1.0, 256)],
)
def test_shingle_components_match_brute_force(spark, words, threshold, block_size):
    rows = generate_mixed_corpus(words, 70)
    sets = [make_shingle_set(text, words) for _, text in rows]
    expected = [
        (*row, len(shingles), *summary)
        for row, shingles, summary in zip(
            rows, sets, summarize_components(rows, sets, threshold)
        )
    ]
    assert sorted_rows(
        near_duplicate_classes(
            create_documents_df(spark, rows), words, threshold, block_size
        )
    ) == sorted_rows(expected)


@pytest.mark.parametrize("block_size", [256, 3])
def test_links_are_counted_once_when_pair_shares_multiple_tiles(spark, block_size):
    rows = generate_mixed_corpus(4, 90)
    sets = [make_shingle_set(text, 3) for _, text in rows]
    link_counts = [
        (
            sum(
                10 * len(shingles & other) >= 7 * len(shingles | other)
                for other in sets
            )
            - 1
            if shingles
            else 0
        )
        for shingles in sets
    ]
    result_df = near_duplicate_classes(
        create_documents_df(spark, rows), 3, 0.7, block_size, count_links=True
    )
    assert sorted_rows(result_df.select("doc_id", "n_links")) == sorted_rows(
        zip([row[0] for row in rows], link_counts)
    )


def test_splitting_large_group_near_threshold_preserves_links(spark):
    rng = random.Random(8)
    texts = [generate_text(rng, 120, 10**5)]
    for _ in range(400):
        texts.append(
            apply_random_edits(
                rng, rng.choice([texts[0], rng.choice(texts)]), rng.randint(0, 4)
            )
        )
    rows = list(enumerate(texts))
    expected = summarize_components(
        rows, [make_shingle_set(text, 3) for text in texts], 0.9
    )
    result_df = near_duplicate_classes(
        create_documents_df(spark, rows), 3, 0.9, block_size=16
    ).orderBy("doc_id")
    assert [
        tuple(row)
        for row in result_df.select("component_id", "component_size").collect()
    ] == expected
    assert 20 < len(set(expected)) < 300


def test_shingle_components_query_matches_brute_force(spark, small):
    table = pq.read_table(f"{small}/documents.parquet").to_pydict()
    rows = list(zip(table["doc_id"], table["text"]))
    sets = [make_shingle_set(text, 3) for text in table["text"]]
    expected = [
        (row[0], len(shingles), *summary)
        for row, shingles, summary in zip(
            rows, sets, summarize_components(rows, sets, 0.9)
        )
    ]
    assert sorted_rows(queries.shingle_components(spark, small)) == sorted_rows(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    nine_words = "a b c d e f g h i"
    ten_words = "a b c d e f g h i j"
    rows = [
        (4, ten_words),
        (3, nine_words),
        (3, nine_words),
        (3, ten_words),
        (None, ten_words),
        (9, "a b c d e f g h"),
        (None, "x"),
        (7, None),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, rows), ["digest", "component_id", "a.b"]
        ),
        1,
        0.9,
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "digest",
        "component_id",
        "a.b",
    ]
    assert sorted_rows(deduplicated_df.select("doc_id")) == [
        (3,),
        (7,),
        (8,),
        (9,),
        (None,),
    ]


@pytest.mark.parametrize("classify", [near_duplicate_classes, similar_document_classes])
def test_handles_empty_input_and_conflicting_column_names(spark, classify):
    assert classify(create_documents_df(spark, [])).count() == 0
    column_names = ["handle", "digest", "leader", "size", "root", "a.b"]
    long_text = generate_text(random.Random(0), 250_000, 10**6)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(2, long_text), (1, f"{long_text} more")]),
        [*column_names, "component_id"],
    )
    assert (
        sorted_rows(
            classify(docs_df).select("component_id", *map("`{}`".format, column_names))
        )
        == [(1, *column_names)] * 2
    )


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), max_size=25),
    st.sampled_from(["0.5", "0.8", "0.9", "1"]),
)
def test_local_joins_match_brute_force(sets, threshold):
    sets, threshold = sorted(sets, key=len), Fraction(threshold)
    for join in (
        ShingleJoin(threshold, 256, 1),
        SignatureJoin(threshold, 256, SIGNATURES),
    ):
        assert join.connect(
            [np.array(sorted(tokens)) for tokens in sets]
        ) == brute_force_components(sets, threshold)


def test_index_skips_entries_that_fail_positional_filter():
    index = SkippingIndex(ShingleJoin(Fraction(1, 2), 256, 1))
    index.add(0, [5, 20, 21, 22, 23, 24])
    index.add(1, [1, 2, 5, 30, 31, 32])
    assert index.candidates([5, 40, 41, 42, 43, 44]) == {0, 1}
    assert index.candidates([5, 40, 41, 42, 43, 44, 45, 46, 47]) == {0}


def test_overlap_is_derived_from_cached_overlap_of_similar_set():
    distant = OverlapCalculator(set(range(50, 150)))
    reference = OverlapCalculator(set(range(100)))
    similar = OverlapCalculator(set(range(2, 103)))
    assert (reference.measure(distant), similar.measure(reference)) == (50, 98)
    reference.known[distant] += 1000
    assert similar.measure(distant) == 1053


@pytest.mark.parametrize("threshold", [0.8, 0.4])
def test_fingerprint_components_match_brute_force(spark, threshold):
    rows = generate_mixed_corpus(2, 70)
    expected = [
        (*row, *summary)
        for row, summary in zip(
            rows,
            summarize_components(
                rows, [make_spot_signature_set(text) for _, text in rows], threshold
            ),
        )
    ]
    assert sorted_rows(
        similar_document_classes(
            create_documents_df(spark, rows), threshold, SIGNATURES, 8
        )
    ) == sorted_rows(expected)


def test_multiset_jaccard_matches_jaccard_of_spot_signatures(spark):
    rng = random.Random(5)
    texts = [generate_text(rng, rng.randint(10, 400), 30) for _ in range(30)]
    pairs = [(text, apply_random_edits(rng, text, 8)) for text in texts] + [
        (a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS
    ]
    fingerprints = SIGNATURES.fingerprint("a"), SIGNATURES.fingerprint("b")
    similarity_df = spark.createDataFrame(pairs, "a string, b string").select(
        "*", multiset_jaccard(*fingerprints), multiset_jaccard(*fingerprints, 0.8)
    )
    for left, right, exact, pruned in similarity_df.collect():
        union = make_spot_signature_set(left) | make_spot_signature_set(right)
        assert exact == (
            len(make_spot_signature_set(left) & make_spot_signature_set(right))
            / len(union)
            if union
            else 1
        )
        assert pruned == (exact if exact >= 0.8 else 0)


def test_boilerplate_without_stopwords_does_not_change_fingerprint():
    article = (
        b"The council was quick to approve a new bridge over the old river crossing"
    )
    plain, with_boilerplate = SpotSignatures().multisets(
        [article, b"Home | Sport | Login\n" + article.upper() + b"\nImprint | Contact"]
    )
    assert len(plain) == 5 and plain.tolist() == with_boilerplate.tolist()


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)), st.integers(0, 10))
def test_pruned_overlap_is_exact_at_or_above_minimum(left, right, min_overlap):
    overlap = len(left & right)
    assert pruned_overlap(
        np.array(sorted(left)), np.array(sorted(right)), min_overlap
    ) == (overlap if overlap >= min_overlap else 0)


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.97"])
def test_compatible_set_sizes_fall_in_same_or_adjacent_partitions(threshold):
    join = SignatureJoin(Fraction(threshold), 256, SIGNATURES)
    sizes = np.arange(1, 50_000)
    assert (join.partitions(sizes) - join.partitions(join.least_size(sizes))).max() == 1
