"""The distributed stage of an exact Jaccard self-join: co-locating potentially similar sets in small tasks.

1. Each set adds its rarest tokens, its *prefix*, to an inverted index. The prefix is slightly longer than prefix
   filtering requires, so similar sets share many posting lists and one common line of boilerplate is not enough.
2. Each posting list keeps the entries that pass the size and position filters. Its smallest ``handle`` (text hash) is
   its ``leader``, and lists with the same leader form a *candidate group*. Similar sets always share a group, and no
   list is expanded into pairs.
3. Each text is shuffled to its few candidate groups, where a local join emits just enough edges to connect its matches.
4. A large group is split into blocks, with one *pivot* text replicated to all of them. Everything connected to the
   pivot is one cluster, so near-duplicates take linear time. Only the remaining sets are compared with every block.

Identical texts share a handle and are treated as one set throughout. Edges (links) can optionally be counted, in which
case no pair may be skipped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.corpus import (
    left_join_results,
    iter_column_chunks,
    chunk_by_size,
    configure_text_session,
    to_record_batch,
    iter_batch_rows,
    to_utf8_bytes,
)
from tillflow.llm.exchange import (
    exchange,
    group_count,
    pack_by_group,
    unpack_and_concat,
)
from tillflow.llm.frequency import FrequencySketch, build_frequency_sketch
from tillflow.llm.words import mix64, ragged_indices, run_start_mask
from tillflow.operators.components import connected_components
from tillflow.operators.lookup import lookup_join, filter_by_batch_ids
from tillflow.session import materialize

# ``lists`` counts the posting lists of a given ``length`` and ``leader`` in which a set has a candidate partner, and
# ``needs`` is the minimum number required for a match. For an uncounted list, ``leader`` holds the token instead and
# ``reach`` is the maximum partner size.
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["handle", "size", "needs", "leader", "length", "reach", "lists"], pa.int64()
    )
)
# A candidate group member, the ``root`` of its local cluster, and whether that cluster contains the pivot.
_MATCH_SCHEMA = pa.schema(
    {
        "leader": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "root": pa.binary(),
        "attached": pa.bool_(),
    }
)
_LINK_COUNT_SCHEMA = pa.schema({"digest": pa.binary(), "n_links": pa.int64()})
_UNCOUNTED = 0
_POSTING_WIDTH = 4
_TOKENS_PER_SPARE = 20
_POSTINGS_PER_RUN = 500_000
_POSTINGS_PER_GROUP = 500_000
_TEXT_BYTES_PER_TOKEN = 5
_TOKENS_PER_BLOCK = 300_000


def text_digest() -> Column:
    """Return a 128-bit digest that identifies a document's text."""
    return F.unhex(F.substring(F.sha2(to_utf8_bytes(), 256), 1, 32))


def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold to an exact fraction, so float rounding cannot exclude pairs exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


@dataclass(frozen=True)
class CandidateGroups:
    """The ``members`` of each candidate group, keyed by leader, and their ``texts``, keyed by digest."""

    frequencies: FrequencySketch
    members: DataFrame
    texts: DataFrame


@dataclass(frozen=True)
class SetSimilarityJoin(ABC):
    """Clusters documents whose token sets are connected by a Jaccard similarity of at least ``threshold``.

    Each task compares at most two blocks of about ``block_size`` sets. Blocks hold fewer sets when the sets are large.
    """

    threshold: Fraction
    block_size: int

    @abstractmethod
    def counted(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the hashes whose frequencies determine the token order."""

    @abstractmethod
    def token_sets(
        self, texts: Sequence[bytes], frequencies: FrequencySketch
    ) -> list[np.ndarray]:
        """Return each text's distinct tokens as sorted integers, with smaller values for rarer tokens."""

    @abstractmethod
    def pairs(
        self, sets: Sequence[np.ndarray], predicate: Callable[[int, int], bool]
    ) -> Iterator[tuple[int, int]]:
        """Join a small batch of sets sorted by ascending size, comparing a pair only if ``predicate`` currently holds."""

    def indexes(self, sizes: np.ndarray) -> list[np.ndarray]:
        """Return the ids of the inverted indexes for sets of these sizes. Similar sets must share at least one."""
        return [np.zeros_like(sizes)]

    def least_overlap(self, size: int, other_size: int) -> int:
        """Return the minimum number of tokens that two sets of these sizes must share to be similar."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-numerator * (size + other_size) // (numerator + denominator))

    def least_size(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum size of a set that can be similar to a set of this size."""
        return -(-self.threshold.numerator * size // self.threshold.denominator)

    def connect(
        self, sets: Sequence[np.ndarray], sides: Sequence[int] | None = None
    ) -> list[set[int]]:
        """Return each set's local cluster, comparing only unconnected pairs whose ``sides`` are opposite or both 0."""
        clusters, sides = [{member} for member in range(len(sets))], sides or [0] * len(
            sets
        )
        for pair in self.pairs(
            sets,
            lambda left, right: sides[left] == -sides[right]
            and right not in clusters[left],
        ):
            smaller, larger = sorted((clusters[member] for member in pair), key=len)
            larger |= smaller
            for member in smaller:
                clusters[member] = larger
        return clusters

    def with_classes(
        self,
        docs: DataFrame,
        has_tokens: Column,
        count_links: bool = False,
        **columns: Column,
    ) -> DataFrame:
        """Add ``columns`` and the cluster columns from ``classes``. Documents without tokens are singleton clusters."""
        clusters_df = self.classes(docs.where(has_tokens), count_links).drop(
            "first_digest"
        )
        joined_df = left_join_results(
            docs.withColumns(columns), clusters_df, {"digest": text_digest()}
        )
        singleton_defaults = {"component_size": 1} | (
            {"n_links": 0} if count_links else {}
        )
        return joined_df.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        ).fillna(singleton_defaults)

    def classes(self, docs: DataFrame, count_links: bool = False) -> DataFrame:
        """Return the cluster assignment of each distinct text, keyed by ``digest``.

        ``component_id`` is the cluster's smallest ``doc_id``, ``first_digest`` is that document's digest, and
        ``component_size`` is the cluster's row count. The text's ``n_links`` is included if ``count_links`` is set.
        """
        candidate_groups = self._gather(docs)
        roots = connected_components(
            self._links(candidate_groups), "digest", "root"
        ).toDF("digest", "root")
        texts = docs.groupBy(text_digest().alias("digest"))
        texts = texts.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        texts = materialize(
            lookup_join(texts, roots, ["digest"]).withColumn(
                "root", F.coalesce("root", "digest")
            )
        )

        sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")
        totals = texts.groupBy("root").agg(
            F.min(sort_key).alias("first"), F.sum("copies").alias("component_size")
        )
        columns = [
            "digest",
            "first.doc_id AS component_id",
            "first.digest AS first_digest",
            "component_size",
        ]
        if count_links:
            texts = lookup_join(
                texts,
                self._link_counts(candidate_groups, texts.select("digest", "copies")),
                ["digest"],
            )
            columns.append("coalesce(n_links, 0) + copies - 1 AS n_links")
        return lookup_join(texts, totals, ["root"]).selectExpr(*columns)

    def _gather(self, docs: DataFrame) -> CandidateGroups:
        spark = configure_text_session(docs.sparkSession)
        texts = docs.select(
            F.xxhash64(to_utf8_bytes()).alias("handle"), to_utf8_bytes().alias("text")
        )
        frequencies = build_frequency_sketch(texts, self.counted)
        prefix_ratio = 1 - float(self.threshold) + 1 / _TOKENS_PER_SPARE
        num_groups = group_count(
            spark,
            prefix_ratio * frequencies.text_bytes / _TEXT_BYTES_PER_TOKEN,
            _POSTINGS_PER_GROUP,
        )
        candidates = materialize(
            exchange(
                texts,
                partial(self._post, frequencies, num_groups),
                self._meet,
                _CANDIDATE_SCHEMA,
            )
        )
        members = materialize(_select_group_members(candidates))
        texts = materialize(
            filter_by_batch_ids(texts, members, "handle")
            .distinct()
            .withColumn("digest", text_digest())
        )
        return CandidateGroups(
            frequencies,
            members.join(texts.drop("text"), "handle"),
            texts.drop("handle"),
        )

    def _spares(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of extra tokens beyond the minimum prefix. Similar sets share that many more prefix tokens."""
        return (
            sizes
            * self.threshold.numerator
            // (self.threshold.denominator * _TOKENS_PER_SPARE)
        )

    def _postings(
        self,
        frequencies: FrequencySketch,
        num_groups: int,
        handles: Sequence[int],
        texts: Sequence[bytes],
    ) -> np.ndarray:
        """Return the shuffle group, posting list key, handle, set size and position of every prefix token.

        A frequent token's posting list may be too large for one task, so its entries are routed to negative group ids
        and counted later by a Spark aggregation.
        """
        texts_by_handle = dict(zip(handles, texts))
        sets = self.token_sets(list(texts_by_handle.values()), frequencies)
        sizes = np.array([len(tokens) for tokens in sets])
        prefix_lengths = np.minimum(
            sizes - self.least_size(sizes) + 1 + self._spares(sizes), sizes
        )
        tokens = np.concatenate(
            [tokens[:length] for tokens, length in zip(sets, prefix_lengths.tolist())]
        )
        set_ids, positions = ragged_indices(prefix_lengths)
        is_frequent = tokens >> 63 > 0
        set_handles = np.array(list(texts_by_handle))[set_ids]
        postings = []
        for index in self.indexes(sizes):
            keys = (mix64(tokens + index[set_ids].view(np.uint64)) >> 1).view(np.int64)
            group_ids = np.where(
                is_frequent, -1 - set_handles % num_groups, keys % num_groups
            )
            postings.append(
                [
                    group_ids,
                    np.where(is_frequent, keys, keys >> 31),
                    set_handles,
                    sizes[set_ids],
                    positions,
                ]
            )
        return np.hstack(postings)

    def _post(
        self, frequencies: FrequencySketch, num_groups: int, rows: Iterable[tuple]
    ) -> Iterator[tuple[int, bytes]]:
        batches = (
            self._postings(frequencies, num_groups, *columns)
            for columns in iter_column_chunks(rows)
        )
        for chunk in chunk_by_size(
            batches, lambda postings: postings.shape[1], _POSTINGS_PER_RUN
        ):
            postings = np.hstack(chunk)
            postings = postings[:, np.lexsort(postings[[1, 4, 2, 0]])]
            postings = postings[:, run_start_mask(*postings)]
            yield from pack_by_group(postings[0], postings[1:])

    def _meet(self, group: int, packets: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
        if group < 0:
            for chunk in chunk_by_size(packets):
                keys, handles, sizes, positions = unpack_and_concat(
                    chunk, _POSTING_WIDTH
                )
                yield self._meetings(
                    handles, sizes, keys, _UNCOUNTED, self._reach(sizes, positions)
                )
            return
        postings = unpack_and_concat(packets, _POSTING_WIDTH)
        postings = postings[:, np.lexsort(postings[[1, 3, 2, 0]])]
        keys, handles, sizes, positions = postings[:, run_start_mask(*postings)]
        has_partner = self._has_partner(keys, sizes, positions)
        keys = keys[has_partner]
        handles = handles[has_partner]
        sizes = sizes[has_partner]
        is_list_start = run_start_mask(keys)
        is_list_start[1:] |= sizes[:-1] < self.least_size(sizes[1:])
        starts = np.flatnonzero(is_list_start)
        list_ids = np.cumsum(is_list_start) - 1
        yield self._meetings(
            handles,
            sizes,
            np.minimum.reduceat(handles, starts)[list_ids],
            np.bincount(list_ids)[list_ids],
            0,
        )

    def _reach(self, sizes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set, assuming these positions are among the first shared tokens."""
        numerator, denominator = self.threshold.as_integer_ratio()
        max_overlap = sizes - np.maximum(positions - self._spares(sizes), 0)
        return max_overlap * (numerator + denominator) // numerator - sizes

    def _has_partner(
        self, keys: np.ndarray, sizes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Flag postings that share a list with another of compatible size. Input must be sorted by list and size."""
        max_sizes = self._reach(sizes, positions)
        list_offsets = np.cumsum(run_start_mask(keys)) << 36
        lower_bounds = np.searchsorted(
            list_offsets + sizes, list_offsets + self.least_size(sizes)
        )
        return np.searchsorted(
            list_offsets + sizes, list_offsets + max_sizes, "right"
        ) - lower_bounds > (sizes <= max_sizes)

    def _meetings(
        self, handles: np.ndarray, sizes: np.ndarray, *list_columns: np.ndarray | int
    ) -> pa.RecordBatch:
        """Group and count identical candidate rows. ``list_columns`` holds each entry's leader, length and reach."""
        rows = np.stack(
            np.broadcast_arrays(
                handles, sizes, 1 + self._spares(self.least_size(sizes)), *list_columns
            )
        )
        rows = rows[:, np.lexsort(rows[[4, 3, 0]])]
        run_starts = np.flatnonzero(run_start_mask(*rows))
        return pa.record_batch(
            [*rows[:, run_starts], np.diff(run_starts, append=len(handles))],
            schema=_CANDIDATE_SCHEMA,
        )

    def _links(self, candidate_groups: CandidateGroups) -> DataFrame:
        """Return ``(digest, root)`` edges with the same connected components as the full similarity graph."""

        def cluster_tile(
            leader: int, sets: Sequence, digests: Sequence, *extra_columns: Sequence
        ) -> Iterator[tuple]:
            sides, pivot_flags = extra_columns
            pivot = pivot_flags.index(True) if any(pivot_flags) else None
            for tokens, digest, is_pivot, members in zip(
                sets, digests, pivot_flags, self.connect(sets, sides)
            ):
                attached = None if is_pivot is None else pivot in members
                yield leader, len(tokens), digest, digests[min(members)], attached

        find_matches = partial(
            self._in_tiles, candidate_groups, cluster_tile, _MATCH_SCHEMA
        )
        matches = find_matches(self._blocks_with_pivot(candidate_groups.members))
        remaining = self._block_pairs(
            matches.where("attached IS NOT NULL").drop("root").distinct()
        )
        remaining = materialize(
            remaining.selectExpr(
                "leader", "tile", "digest", "side", "false AS is_pivot"
            )
        )
        if not remaining.isEmpty():
            matches = matches.unionByName(find_matches(remaining))
        return matches.select("digest", "root")

    def _link_counts(
        self, candidate_groups: CandidateGroups, copy_counts: DataFrame
    ) -> DataFrame:
        """Count the rows of other texts similar to each ``digest``. Each pair is counted under only one leader."""

        def count_tile_links(
            leader: int, sets: Sequence, digests: Sequence, *extra_columns: Sequence
        ) -> Iterator[tuple]:
            sides, earlier_leaders, weights = extra_columns
            earlier_leaders, counts = list(map(set, earlier_leaders)), Counter()

            def should_count(left: int, right: int) -> bool:
                return sides[left] == -sides[right] and earlier_leaders[
                    left
                ].isdisjoint(earlier_leaders[right])

            for left, right in self.pairs(sets, should_count):
                counts[digests[left]] += weights[right]
                counts[digests[right]] += weights[left]
            return iter(counts.items())

        preceding_rows = (
            Window.partitionBy("digest")
            .orderBy("leader")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        members = candidate_groups.members.withColumn(
            "earlier_leaders", F.collect_list("leader").over(preceding_rows)
        )
        assignments = self._block_pairs(
            members.join(copy_counts, "digest").withColumn("attached", F.lit(False))
        )
        assignments = assignments.select(
            "leader", "tile", "digest", "side", "earlier_leaders", "copies"
        )
        counts = self._in_tiles(
            candidate_groups, count_tile_links, _LINK_COUNT_SCHEMA, assignments
        )
        return counts.groupBy("digest").agg(F.sum("n_links").alias("n_links"))

    def _blocks(self) -> Column:
        """Return an aggregate expression for the number of blocks that a group of sets needs."""
        return F.ceil(
            F.greatest(
                F.count("*") / self.block_size, F.sum("size") / _TOKENS_PER_BLOCK
            )
        )

    def _blocks_with_pivot(self, members: DataFrame) -> DataFrame:
        """Assign each member to one block of its group, and replicate the most representative one to every block."""
        pivot_score = F.struct(F.col("lists") / F.col("size"), "digest")
        plans = members.groupBy("leader").agg(
            self._blocks().alias("blocks"), F.max(pivot_score)["digest"].alias("pivot")
        )
        tiles_expr = "IF(digest = pivot, sequence(0, blocks - 1), array(pmod(xxhash64(leader, digest), blocks)))"
        is_pivot_expr = "IF(blocks > 1, digest = pivot, NULL) AS is_pivot"
        return lookup_join(members, plans, ["leader"]).selectExpr(
            "leader",
            f"explode({tiles_expr}) AS tile",
            "digest",
            "0 AS side",
            is_pivot_expr,
        )

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each block of members not ``attached`` to the pivot with every block, using one ``tile`` per pair.

        The two blocks of a tile get ``side`` -1 and 1. A block paired with itself gets 0.
        """
        block_counts = members.groupBy("leader", "attached").agg(
            self._blocks().alias("blocks")
        )
        unattached_blocks = F.expr("sum(IF(attached, 0, blocks)) AS loose")
        plans = (
            block_counts.groupBy("leader")
            .agg(unattached_blocks, F.sum("blocks").alias("blocks"))
            .where("loose > 0")
        )
        block_expr = "IF(attached, loose, 0) + pmod(xxhash64(digest), IF(attached, blocks - loose, loose)) AS block"
        tile_expr = "least(block, other) * blocks + greatest(block, other) AS tile"
        return (
            lookup_join(members, plans, ["leader"], "inner")
            .selectExpr(
                "*",
                block_expr,
                "explode(sequence(0, IF(attached, loose, blocks) - 1)) AS other",
            )
            .selectExpr("*", tile_expr, "int(sign(block - other)) AS side")
        )

    def _in_tiles(
        self,
        candidate_groups: CandidateGroups,
        func: Callable[..., Iterator[tuple]],
        schema: pa.Schema,
        assignments: DataFrame,
    ) -> DataFrame:
        """Call ``func`` per ``(leader, tile)`` with its sets, sorted by size, and the other ``assignments`` columns."""
        frequencies = candidate_groups.frequencies

        def process_tiles(rows: Iterable[tuple]) -> Iterator[tuple]:
            for (leader, _), tile_rows in groupby(rows, itemgetter(0, 1)):
                _, _, *columns, texts = zip(*tile_rows)
                sets = chain(
                    *(
                        self.token_sets(chunk, frequencies)
                        for chunk in chunk_by_size(texts)
                    )
                )
                yield from func(
                    leader,
                    *zip(*sorted(zip(sets, *columns), key=lambda row: len(row[0]))),
                )

        def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in chunk_by_size(process_tiles(iter_batch_rows(batches))):
                yield to_record_batch(rows, schema)

        tiles = assignments.join(candidate_groups.texts, "digest").select(
            *assignments.columns, "text"
        )
        tiles = tiles.repartition("leader", "tile").sortWithinPartitions(
            "leader", "tile", "digest"
        )
        return materialize(tiles.mapInArrow(join_tiles, from_arrow_schema(schema)))


def _select_group_members(candidates: DataFrame) -> DataFrame:
    """Return each leader's member sets, with the total number of ``lists`` in which each set has a candidate partner.

    Similar sets share at least ``needs`` posting lists, so each set can skip ``needs - 1`` of its lists without losing
    a match. Both sets of a pair skip their longest lists.
    """
    uncounted = candidates.where(F.col("length") == _UNCOUNTED)
    postings = uncounted.drop("length").withColumnRenamed("leader", "token").distinct()
    list_stats = postings.groupBy("token").agg(
        F.min("handle").alias("leader"),
        F.count("*").alias("length"),
        F.min("size").alias("smallest"),
    )
    size_filtered = lookup_join(postings, list_stats, ["token"]).where(
        "reach >= smallest"
    )
    counted = (
        size_filtered.select(*candidates.columns)
        .unionByName(candidates)
        .where("length > 1")
    )
    handle_window = Window.partitionBy("handle")
    running_total = F.sum("lists").over(
        handle_window.orderBy(F.desc("length"), "leader")
    )
    return (
        counted.withColumns(
            {
                "needed": running_total >= F.col("needs"),
                "total": F.sum("lists").over(handle_window),
            }
        )
        .where("needed")
        .groupBy("handle", "leader")
        .agg(F.max("size").alias("size"), F.max("total").alias("lists"))
    )


def rank_tokens_by_frequency(
    hashes: np.ndarray, levels: np.ndarray, frequency_scores: np.ndarray | int = 0
) -> np.ndarray:
    """Encode tokens to sort rarest first: infrequent tokens by ``frequency_scores``, then frequent ones by ``levels``."""
    ranks = np.where(levels > 0, levels + 128, np.minimum(frequency_scores, 127))
    return ranks.astype(np.uint64) << 56 | hashes >> 8
