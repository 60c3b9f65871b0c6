"""Tests for the BPE codec, using tiktoken as the reference, and for its perfect hash table."""

from __future__ import annotations

import base64
import hashlib
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, create_documents_df, sorted_rows
from tillflow.llm import queries
from tillflow.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from tillflow.llm.perfect_hash import PerfectHashTable


def published(name: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file()


@pytest.fixture(scope="module")
def oracle() -> tiktoken.Encoding:
    return published("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    whitespace_text = "".join(
        f"a{space}{space} {space}b"
        for space in "\x1c\x1f\x85\xa0\u180e\u2028\u3000\u200b\ufeff\0"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        whitespace_text,
        "<|endoftext|>",
        "it's  I'LL they've   \n\n x ",
        "ab" * 20_000,
        "word " * 300_000,
    ]
    codec = BytePairCodec.from_file(name)
    oracle = published(name)
    encoded_df = create_documents_df(
        spark, [(None, text) for text in texts]
    ).withColumn("ids", codec.encode())
    rows = encoded_df.select("text", "ids", codec.decode("ids")).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert (
            ids == oracle.encode_ordinary(text or "")
            and decoded == (text or "").encode()
        )


def test_report_digests_match_tiktoken(spark, small, oracle):
    table = pq.read_table(f"{small}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            *[
                hashlib.sha256(value.encode()).hexdigest()
                for value in (" ".join(map(str, ids)), text)
            ],
        )
        for doc_id, text, ids in zip(
            table["doc_id"], table["text"], map(oracle.encode_ordinary, table["text"])
        )
    ]
    assert sorted_rows(queries.token_round_trip(spark, small)) == sorted_rows(expected)


def test_decode_returns_null_for_unknown_ids_and_handles_empty_input(spark, codec):
    ids_df = spark.createDataFrame(
        [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([10**6],)],
        "ids array<int>",
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]
    assert (
        create_documents_df(spark, []).select(codec.decode(codec.encode())).collect()
        == []
    )


@given(
    st.text("aeinst", min_size=1, max_size=60)
    | st.text("=-", min_size=1, max_size=200)
    | st.text("éü東", min_size=1)
)
def test_encode_pre_token_matches_tiktoken(codec, oracle, pre_token):
    assert codec.encode_pre_token(pre_token.encode()) == oracle.encode_ordinary(
        pre_token
    )


@given(st.sets(st.binary(max_size=6), min_size=1, max_size=200), st.binary(max_size=6))
def test_perfect_hash_is_minimal_and_collision_free(keys, probe_key):
    entries = {key: index for index, key in enumerate(keys)}
    table = PerfectHashTable(entries)
    assert sorted(map(table.slot, keys)) == list(range(len(keys)))
    assert all(table.get(key) == entries.get(key) for key in [*keys, probe_key])


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="single bytes"):
        BytePairCodec({b"a": 0})
