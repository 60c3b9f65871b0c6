"""Word-level language identification that supports mixed-language text.

A conditional random field (CRF) scores each word from its prefixes, suffixes, byte n-grams and lexicon entry, and
learns transition weights between languages. Labels are only available per document, so training chains are spliced
together from short segments of different documents. A document's language is the one with the highest expected word
count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.chain_crf import ChainModel, Chains, fit_chain_model
from tillflow.llm.corpus import (
    CHUNK_BYTES,
    chunk_by_size,
    configure_text_session,
    to_utf8_bytes,
    with_struct_fields,
)
from tillflow.llm.words import (
    GOLDEN,
    LOW_BYTE_MASKS,
    TokenizedTexts,
    tokenize_casefolded,
    sliding_uint64,
    ragged_indices,
    run_start_mask,
)

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_AFFIX_BYTES = (1, 2, 3, 4)
_GRAM_BYTES = (2, 3, 4)
_LEXICON_COUNT = 3
_CHAIN_WORDS = 512
_TRAINING_CHAIN_WORDS = 64
_SPLICED_WORDS = 24
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, segments array<struct<lang: string, words: long>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted word ``hashes``, with ``entries`` encoding each word's most likely language and its specificity to it."""

    hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def count(cls, hashes: np.ndarray, labels: np.ndarray) -> Lexicon:
        unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
        counts = np.zeros((labels.max() + 1, len(unique_hashes)), np.float32)
        np.add.at(counts, (labels, word_ids), 1)
        is_frequent = counts.sum(axis=0) >= _LEXICON_COUNT
        rates = counts[:, is_frequent] / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        )
        specificity_bins = (4 * rates.max(axis=0) / rates.sum(axis=0)).astype(np.int64)
        return cls(
            unique_hashes[is_frequent],
            (1 + 8 * rates.argmax(axis=0) + specificity_bins).astype(np.uint64),
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 for out-of-vocabulary words."""
        return np.append(self.entries, np.uint64(0))[
            pd.Index(self.hashes).get_indexer(hashes)
        ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identifier. If fitted without any text, it has no ``languages`` and always predicts ``und``."""

    languages: tuple[str, ...] = ()
    lexicon: Lexicon | None = None
    model: ChainModel | None = None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` (the expected fraction of words in that language) and ``segments`` (runs of
        consecutive words with the same most likely language).

        Uses only the ``text`` column, processed in full in chains of up to 512 words. Null texts and texts without
        letters get ``und`` with a score of 0. Ties go to the language whose name sorts first.
        """
        configure_text_session(docs.sparkSession)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            chunks = chunk_by_size(
                texts.to_pylist(), limit=8 * CHUNK_BYTES // max(len(self.languages), 4)
            )
            return pa.concat_arrays([self.predict(chunk) for chunk in chunks])

        return with_struct_fields(
            docs,
            predict(
                to_utf8_bytes(
                    F.when(has_letter() & F.lit(bool(self.languages)), F.col("text"))
                )
            ),
        )

    def predict(self, texts: Sequence[bytes]) -> pa.StructArray:
        words = tokenize_casefolded(texts)
        text_indices, _ = ragged_indices(words.counts)
        marginals = np.zeros((1, 0))
        if len(text_indices):
            marginals, _ = self.model.infer(
                _build_chains(words, self.lexicon, _cut(words.counts, _CHAIN_WORDS))
            )
        scores = np.stack(
            [np.bincount(text_indices, row, len(texts)) for row in marginals]
        ) / np.maximum(words.counts, 1)

        language_names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=0)
        segment_starts = np.flatnonzero(run_start_mask(text_indices, labels))
        segment_fields = [
            language_names.take(labels[segment_starts]),
            np.diff(segment_starts, append=len(labels)),
        ]
        fields = [
            language_names.take(
                np.where(words.counts > 0, scores.argmax(axis=0), len(self.languages))
            ),
            np.minimum(scores.max(axis=0), 1.0),
            pa.ListArray.from_arrays(
                np.searchsorted(segment_starts, words.bounds),
                pa.StructArray.from_arrays(segment_fields, ["lang", "words"]),
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "segments"])


def fit_language_identifier(
    labelled_df: DataFrame,
    sample_size: int = 2000,
    excerpt_chars: int = 1000,
    epochs: int = 30,
) -> LanguageIdentifier:
    """Fit a language identifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Trains on at most ``sample_size`` distinct texts, roughly balanced across languages, using ``excerpt_chars``
    characters from the middle of each. Sampling is deterministic and independent of row order.
    """
    sample = _collect_training_sample(
        labelled_df.where(F.col("lang").isNotNull() & has_letter()),
        sample_size,
        excerpt_chars,
    )
    words = tokenize_casefolded([excerpt for _, excerpt in sample])
    if not len(words.starts):
        return LanguageIdentifier()
    languages, text_labels = np.unique(
        [lang for lang, _ in sample], return_inverse=True
    )
    labels = np.repeat(text_labels, words.counts)
    lexicon = Lexicon.count(words.hashes(), labels)

    rng = np.random.default_rng(0)
    segment_ids = np.cumsum(rng.random(len(labels)) < 1 / _SPLICED_WORDS)
    shuffled_order = np.argsort(
        rng.permutation(segment_ids[-1] + 1)[segment_ids], kind="stable"
    )
    chains = _build_chains(
        words,
        lexicon,
        _cut(np.array([len(labels)]), _TRAINING_CHAIN_WORDS),
        shuffled_order,
    )
    model = fit_chain_model(
        chains, labels[shuffled_order], len(languages), 2**_FEATURE_BITS, epochs
    )
    return LanguageIdentifier(tuple(languages.tolist()), lexicon, model)


def _collect_training_sample(
    labelled_df: DataFrame, sample_size: int, excerpt_chars: int
) -> list[tuple[str, bytes]]:
    counts = labelled_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"At most {_MAX_LANGUAGES} languages can be learned")
    if not counts:
        return []
    # A uniform hash in [0, 1) times the language's row count approximates the text's rank within that language.
    language_count = F.create_map(*[F.lit(value) for row in counts for value in row])[
        F.col("lang")
    ]
    approx_rank = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40 * language_count
    start = F.greatest((F.length("text") - excerpt_chars) / 2, F.lit(0)).cast("int") + 1
    sample_df = labelled_df.select(
        approx_rank.alias("place"),
        "lang",
        to_utf8_bytes(F.substring("text", start, excerpt_chars)).alias("excerpt"),
    )
    sample_df = (
        sample_df.where(F.col("place") < sample_size)
        .distinct()
        .orderBy("place", "lang")
        .limit(sample_size)
    )
    return [(row.lang, bytes(row.excerpt)) for row in sample_df.collect()]


def _build_chains(
    words: TokenizedTexts,
    lexicon: Lexicon,
    lengths: np.ndarray,
    order: np.ndarray | slice = slice(None),
) -> Chains:
    """Build CRF chains from the words in the given ``order``, extracting features once per distinct word."""
    word_ids, hashes = pd.factorize(words.hashes())
    starts, ends = np.empty((2, len(hashes)), np.int64)
    starts[word_ids], ends[word_ids] = words.starts, words.ends
    byte_windows = sliding_uint64(words.data)
    vocab_ids = np.arange(len(hashes))

    templates = [(vocab_ids, lexicon.look_up(hashes))]
    for size in _AFFIX_BYTES:
        affix_lengths = np.minimum(ends - starts, size)
        templates += [
            (vocab_ids, byte_windows[offset] & LOW_BYTE_MASKS[affix_lengths])
            for offset in (starts, ends - affix_lengths)
        ]
    for size in _GRAM_BYTES:
        feature_word_ids, offsets = ragged_indices(
            np.maximum(ends - starts - size + 1, 0)
        )
        templates.append(
            (
                feature_word_ids,
                byte_windows[starts[feature_word_ids] + offsets] & LOW_BYTE_MASKS[size],
            )
        )
    features = [
        (values | template_id << 40) * GOLDEN >> 64 - _FEATURE_BITS
        for template_id, (_, values) in enumerate(templates)
    ]
    feature_word_ids = np.concatenate([ids for ids, _ in templates])
    return Chains(
        lengths,
        word_ids[order],
        feature_word_ids,
        np.concatenate(features).view(np.int64),
    )


def _cut(word_counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return the chain lengths from splitting each text into chains of at most ``max_length`` words."""
    text_indices, chain_indices = ragged_indices(-(-word_counts // max_length))
    return np.minimum(
        word_counts[text_indices] - chain_indices * max_length, max_length
    )


def has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
