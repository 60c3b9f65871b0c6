"""Tests for packet serialization, and for the operators that use it at the group counts of a very large corpus."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import create_documents_df, sorted_rows, generate_mixed_corpus
from tillflow.llm import repeats, set_join
from tillflow.llm.exchange import (
    pack,
    pack_by_group,
    piece_bytes,
    unpack,
    unpack_and_concat,
)
from tillflow.llm.jaccard_join import near_duplicate_classes
from tillflow.llm.suffix_array import remove_repeated_bytes
from tillflow.llm.suffix_tree import remove_repeated_passages


def random_columns(n_columns: int, n_rows: int) -> np.ndarray:
    return np.random.default_rng(n_rows).integers(-(2**63), 2**63, (n_columns, n_rows))


@given(st.integers(1, 5), st.integers(0, 40), st.lists(st.binary(max_size=20)))
def test_pack_unpack_round_trip(n_columns, n_rows, payloads):
    columns = random_columns(n_columns, n_rows).tolist()
    packet = pack(columns, payloads)
    unpacked_columns, unpacked_payloads = unpack(packet)
    assert (unpacked_columns.tolist(), unpacked_payloads) == (columns, payloads)
    assert piece_bytes(packet) == sum(map(len, payloads))


@given(st.lists(st.integers(1, 40), max_size=8))
def test_pack_by_group_matches_packing_each_group_separately(group_sizes):
    groups = np.repeat(np.arange(len(group_sizes)) - 2, group_sizes)
    columns = random_columns(3, len(groups))
    packets = dict(pack_by_group(groups, columns))
    assert packets == {
        group: pack(columns[:, groups == group]) for group in groups.tolist()
    }
    assert sorted(unpack_and_concat(packets.values(), 3).T.tolist()) == sorted(
        columns.T.tolist()
    )


def test_single_row_packet_has_low_overhead():
    assert len(pack(random_columns(4, 1))) <= 48


@pytest.mark.parametrize(
    "operator",
    [near_duplicate_classes, remove_repeated_bytes, remove_repeated_passages],
)
def test_result_is_independent_of_group_count(spark, monkeypatch, operator):
    docs = create_documents_df(spark, generate_mixed_corpus(11))
    expected = sorted_rows(operator(docs))
    for module in (repeats, set_join):
        monkeypatch.setattr(module, "group_count", lambda *_: 8_000_000)
    assert sorted_rows(operator(docs)) == expected
