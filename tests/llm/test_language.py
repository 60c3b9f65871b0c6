"""Tests for CRF inference against brute-force enumeration, and for language identification on unseen texts."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.texts import create_documents_df, sorted_rows, with_conflicting_columns
from tillflow.llm import queries
from tillflow.llm.chain_crf import forward_backward
from tillflow.llm.language import LanguageIdentifier, fit_language_identifier

# Two synthetic languages that share the word "ma".
SYLLABLES = {"aa": ["ka", "ko", "tu", "ri"], "bb": ["zé", "bli", "gno", "vrü"]}


def generate_language_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(
        rng.choice(["ma", "".join(rng.choices(SYLLABLES[lang], k=3))])
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (generate_language_text(rng, lang, 80), lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]
    return spark.createDataFrame(
        [*rows, rows[0], (None, "aa"), ("123", "cc"), ("kako", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def identifier(labelled) -> LanguageIdentifier:
    return fit_language_identifier(labelled)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 4, 1, 4, 3])
    potentials = rng.random((3, lengths.sum()))
    transition_weights = rng.random((3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transition_weights)
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = potentials[paths, positions].prod(axis=1) * transition_weights[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(potentials, transition_weights, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_labels_code_switched_words_by_context(spark, identifier):
    text = "kakotu ma ma rikoka ma tutuko. Zébligno ma vrüzébli ma ma gnognozé ma blivrüzé!"
    (row,) = identifier.identify(create_documents_df(spark, [(1, text)])).collect()
    assert [tuple(segment) for segment in row.segments] == [("aa", 6), ("bb", 8)]
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(8 / 14, abs=0.03))


def test_handles_edge_case_and_very_long_texts(spark, identifier):
    rng = random.Random(1)
    long_mixed_text = f"{generate_language_text(rng, 'aa', 100_000)} {generate_language_text(rng, 'bb', 300_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 🙂"),
        (4, "KAKOTU"),
        (4, "KAKOTU"),
        (None, long_mixed_text),
    ]
    predictions_df = identifier.identify(
        with_conflicting_columns(create_documents_df(spark, rows), ["score", "lang"])
    )
    assert sorted_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score * 4) / 4", "lang")
    ) == sorted_rows(
        [
            *[(doc_id, "und", 0.0, "lang") for doc_id in (1, 2, 3)],
            *[(4, "aa", 1.0, "lang")] * 2,
            (None, "bb", 0.75, "lang"),
        ]
    )


def test_score_filter_does_not_reevaluate_udf(spark, identifier, capsys):
    identifier.identify(create_documents_df(spark, [(1, "kako")])).filter(
        "score > 0.5"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_fit_is_independent_of_row_order(labelled, identifier):
    refitted = fit_language_identifier(labelled.repartition(5))
    assert refitted.languages == ("aa", "bb") and np.array_equal(
        refitted.model.weights, identifier.model.weights
    )


def test_predicts_undetermined_without_training_labels(spark, labelled, identifier):
    untrained = fit_language_identifier(labelled.limit(0))
    assert (
        untrained.identify(create_documents_df(spark, [(1, "kakotu")]))
        .first()
        .lang_pred
        == "und"
    )
    assert identifier.identify(create_documents_df(spark, [])).collect() == []


def test_fits_on_single_short_text(spark):
    identifier = fit_language_identifier(
        spark.createDataFrame([("kako", "aa")], "text string, lang string")
    )
    assert identifier.identify(
        create_documents_df(spark, [(1, "other words")])
    ).first()[2:4] == ("aa", 1.0)


def test_held_out_accuracy(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = queries.document_languages(spark, medium).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95
