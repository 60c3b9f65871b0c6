"""Finding benchmark text in training documents, also where some of its words were replaced.

A spaced seed is a mask that hashes some positions of a stretch of words and ignores the others (Ma, Tromp and Li,
"PatternHunter", 2002), so a replaced word under a gap leaves the hash as it was. The seeds of both sides are joined,
each with the words around it, and every hit is verified on those words. A Bloom filter of bounded size keeps nearly
all seeds of the training side out of that join.

Benchmarks are often written from a template, whose phrases stand in thousands of items and in countless documents. Such
a *common* seed is not joined, since that would pair them all. The windows around it are hashed once for each way to
leave out the words that may differ, and are verified by a lookup of those hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import (
    left_join_results,
    iter_column_chunks,
    select_keyed_texts,
    configure_text_session,
    row_key,
    iter_batch_rows,
    to_utf8_bytes,
)
from tillflow.llm.words import tokenize_casefolded, hash_ngrams, ragged_indices
from tillflow.operators.combine import union_all
from tillflow.operators.lookup import lookup_join
from tillflow.session import materialize

_FILTER_BITS_PER_SEED = 256
_MOST_FILTER_BITS = 28
_PROBE_SHIFTS = (36, 18, 0)
_SEED_SCHEMA = (
    "id long, text_hash long, seed long, place long, length long, context array<int>"
)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, mark in enumerate(mask) if mark == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is a ``window`` of words that agree with a benchmark item's but for ``substitutions``.

    The ``masks`` must find every such window, wherever the substitutions fall. An item shorter than the window
    overlaps only whole and unchanged, and one shorter than every mask is too short to tell from chance.
    """

    masks: tuple[str, ...] = ("1110111", "111010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placed = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in placed):
                raise ValueError(
                    f"The masks miss a window whose words {replaced} are replaced"
                )

    @property
    def lead(self) -> int:
        """How many words before its seed a window can start."""
        return self.window - min(map(len, self.masks))

    def of(self, texts: DataFrame, bloom: np.ndarray | None = None) -> DataFrame:
        """The seeds of ``keyed_texts``, or those that pass a filter, with their ``place``, the ``length`` of the text
        and the hashes of the words that windows around them cover, which are 0 beyond the text.
        """

        def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, text_hashes, some in iter_column_chunks(iter_batch_rows(batches)):
                words = tokenize_casefolded(some)
                hashes, (owners, places) = words.hashes(), ragged_indices(words.counts)
                for number, mask in enumerate(self.masks):
                    values = (hash_ngrams(hashes, _mask_offsets(mask)) + number).view(
                        np.int64
                    )
                    hits = (
                        np.arange(len(values))
                        if bloom is None
                        else _probe_bloom_filter(bloom, values)
                    )
                    hits = hits[places[hits] + len(mask) <= words.counts[owners[hits]]]
                    texts = owners[hits]
                    around = hits[:, None] + np.arange(-self.lead, self.window)
                    inside = (around >= words.bounds[texts, None]) & (
                        around < words.bounds[texts + 1, None]
                    )
                    context = (
                        hashes.take(around, mode="clip").astype(np.int32) | 1
                    ) * inside
                    columns = {
                        "id": pa.array(ids, pa.int64()).take(texts),
                        "text_hash": pa.array(text_hashes, pa.int64()).take(texts),
                        "seed": values[hits],
                        "place": places[hits],
                        "length": words.counts[texts],
                        "context": pa.ListArray.from_arrays(
                            np.arange(len(hits) + 1) * around.shape[1], context.ravel()
                        ),
                    }
                    yield pa.record_batch(columns)

        return texts.mapInArrow(seeds, _SEED_SCHEMA)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    few: int = 32,
) -> DataFrame:
    """Add ``contaminated``, the ``item_ids`` of the ``benchmark`` texts that the document overlaps, in ascending
    order, and ``n_overlap_words``, the number of its words that lie in such overlaps.

    Words are runs of letters and digits, so case, punctuation and spacing make no difference. Null and empty texts
    overlap nothing on either side. An item without an ``item_id`` contaminates but is not listed. A seed that occurs
    more than a ``few`` times in the benchmark counts as common, which changes the plan but not the result.
    """
    configure_text_session(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("long"), F.xxhash64("text"), to_utf8_bytes()
    ).distinct()
    test_seeds = materialize(
        seeds.of(items).drop("text_hash").withColumnRenamed("id", "item_id")
    )
    doc_seeds = seeds.of(select_keyed_texts(docs), _build_bloom_filter(test_seeds))
    common = materialize(
        test_seeds.groupBy("seed").count().filter(F.col("count") > few).select("seed")
    )
    if common.isEmpty():
        found = _verified(doc_seeds, test_seeds, seeds)
    else:
        sides = materialize(doc_seeds), test_seeds
        found = union_all(
            verify(*[side.join(common, "seed", how) for side in sides], seeds)
            for verify, how in (
                (_verified, "left_anti"),
                (_match_by_hash_lookup, "left_semi"),
            )
        )
    overlaps = found.groupBy("id", "text_hash").agg(
        F.lit(True).alias("contaminated"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        _count_covered_words(F.collect_set("span")).alias("n_overlap_words"),
    )
    marked = left_join_results(docs, materialize(overlaps), row_key()).fillna(
        {"contaminated": False, "n_overlap_words": 0}
    )
    return marked.withColumn(
        "item_ids", F.coalesce("item_ids", F.array().cast("array<long>"))
    )


def _verified(
    doc_seeds: DataFrame, test_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """The document, ``item_id`` and ``span`` of every hit that has an overlap around it.

    A place where either text has ended counts as a whole window of differences. Both lists pass through a generator,
    so that each is worked out once and not copied into every expression that uses it.
    """

    def difference(word: Column, item_word: Column) -> Column:
        return F.when((word == 0) | (item_word == 0), seeds.window).otherwise(
            (word != item_word).cast("int")
        )

    size = F.least("item_length", F.lit(seeds.window)).cast("int")
    allowed = F.when(size == seeds.window, seeds.substitutions).otherwise(0)

    def overlaps(shift: Column) -> Column:
        return (
            F.aggregate(
                F.slice("differences", shift + 1, size),
                F.lit(0),
                lambda total, one: total + one,
            )
            <= allowed
        )

    hits = doc_seeds.join(
        test_seeds.selectExpr(
            "seed", "item_id", "length AS item_length", "context AS item_context"
        ),
        "seed",
    )
    return (
        hits.withColumn(
            "differences",
            F.explode(F.array(F.zip_with("context", "item_context", difference))),
        )
        .withColumn(
            "shifts",
            F.explode(F.array(F.filter(F.lit(list(range(seeds.lead + 1))), overlaps))),
        )
        .filter(F.size("shifts") > 0)
        .select(
            "id",
            "text_hash",
            "item_id",
            _to_absolute_span(
                seeds, F.array_min("shifts"), F.array_max("shifts") + size
            ),
        )
    )


def _match_by_hash_lookup(
    doc_seeds: DataFrame, test_seeds: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """What ``_verified`` finds, with spans and items in separate rows, and without pairing the hits of a seed.

    Each hash of the benchmark names the set of items that have it, so a document meets a set's items only once.
    """
    item_windows = _with_candidate_windows(test_seeds, seeds).filter(
        F.col("size") == F.least("length", F.lit(seeds.window))
    )
    item_hashes = materialize(
        _gapped_hashes(item_windows, ["item_id"], seeds).distinct()
    )
    sets = materialize(
        item_hashes.groupBy("gapped").agg(
            F.bit_xor(F.xxhash64("item_id")).alias("item_set")
        )
    )
    members = item_hashes.join(sets, "gapped").select("item_set", "item_id").distinct()

    matches = _gapped_hashes(
        _with_candidate_windows(doc_seeds, seeds), ["id", "text_hash", "span"], seeds
    ).join(sets, "gapped")
    matches = materialize(matches.drop("gapped").distinct())
    listed = matches.drop("span").distinct().join(members.hint("rebalance"), "item_set")
    return listed.unionByName(matches, allowMissingColumns=True).drop("item_set")


def _with_candidate_windows(seeded: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Add the ``size``, ``span`` and ``words`` of every stretch around a seed that a window or a short item can be."""
    shift, size = F.col("shift"), F.col("size")
    return (
        seeded.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(seeds.lead))))
        .withColumn(
            "size", F.explode(F.sequence(seeds.window - shift, F.lit(seeds.window)))
        )
        .select(
            "*",
            _to_absolute_span(seeds, shift, shift + size),
            F.slice("context", shift + 1, size).alias("words"),
        )
        .filter("NOT array_contains(words, 0)")
    )


def _gapped_hashes(
    windows: DataFrame, owner: Sequence[str], seeds: SpacedSeeds
) -> DataFrame:
    """The ``owner`` columns with one ``gapped`` hash of the words for each choice of those that may be replaced."""
    choices = [
        [int(at not in gaps) for at in range(seeds.window)]
        for gaps in combinations(range(seeds.window), seeds.substitutions)
    ]
    unchanged = F.array(F.array_repeat(F.lit(1), F.size("words")))
    masks = F.when(
        F.size("words") == seeds.window,
        F.from_json(F.lit(str(choices)), "array<array<int>>"),
    )
    masked = (
        windows.select(*owner, "words")
        .distinct()
        .withColumn("mask", F.explode(masks.otherwise(unchanged)))
    )
    return masked.select(
        *owner,
        F.xxhash64(F.zip_with("words", "mask", lambda word, bit: word * bit)).alias(
            "gapped"
        ),
    )


def _to_absolute_span(seeds: SpacedSeeds, start: Column, end: Column) -> Column:
    """Two places in a seed's context, as places in its text."""
    origin = F.col("place") - seeds.lead
    return F.struct((origin + start).alias("start"), (origin + end).alias("end")).alias(
        "span"
    )


def _count_covered_words(spans: Column) -> Column:
    """The number of words in the union of the spans."""

    def state(words: Column, reached: Column) -> Column:
        return F.struct(
            words.cast("long").alias("words"), reached.cast("long").alias("reached")
        )

    def add(so_far: Column, span: Column) -> Column:
        reached = F.greatest(so_far["reached"], span["end"])
        return state(
            so_far["words"] + reached - F.greatest(so_far["reached"], span["start"]),
            reached,
        )

    return F.aggregate(F.sort_array(spans), state(F.lit(0), F.lit(0)), add)["words"]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """The bytes of a filter over the seeds, 32 MiB at most. A fuller one passes more seeds on but loses none."""
    size = 2 ** min(
        (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(), _MOST_FILTER_BITS
    )
    probes = F.array(
        *[F.shiftright("seed", shift).bitwiseAND(size - 1) for shift in _PROBE_SHIFTS]
    )
    bits = seeds.select(F.explode(probes).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("place")
    )
    filled = bits.agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits")).toArrow()
    bloom = np.zeros(size // 64, "<i8")
    bloom[filled["place"].to_numpy()] = filled["bits"].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    places = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        bits = seeds >> shift & 8 * len(bloom) - 1
        passed = np.flatnonzero(
            bloom.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1 > 0
        )
        places, seeds = places[passed], seeds[passed]
    return places
