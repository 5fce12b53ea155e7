"""Test byte-level BPE against tiktoken and for lossless round trips."""

from __future__ import annotations

from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pointsmith.llm import queries
from pointsmith.llm.byte_bpe import (
    BytePairCodec,
    decode_tokens,
    encode_texts,
    merge_bytes,
)
from pointsmith.llm.corpus import get_tokenizer_path
from pointsmith.llm.perfect_hash import ABSENT, PerfectHash
from pointsmith.llm.pretokens import SPLIT_PATTERN, split_pretokens
from pointsmith.llm.workers import WorkerCache
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
tricky_texts = st.lists(st.text(" \n\t\x1c  　'stlaé1½.…日😀", max_size=25), max_size=5)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_rank_file(get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, Path(get_tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=6), unique=True, max_size=200),
    st.lists(st.binary(max_size=6)),
)
def test_perfect_hash_finds_only_indexed_keys(keys, probes):
    indices = PerfectHash(pa.array(keys, pa.binary())).find(
        pa.array(keys + probes, pa.binary())
    )
    assert indices.tolist() == [
        keys.index(key) if key in keys else ABSENT for key in keys + probes
    ]


@settings(deadline=None, max_examples=300)
@given(tricky_texts)
def test_per_word_pretokenization_matches_full_text_regex(texts):
    indices, pretokens = split_pretokens(pa.array(texts, pa.string()))
    actual = [
        [pretokens[index].as_py().decode() for index in row]
        for row in indices.to_pylist()
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(deadline=None)
@given(tricky_texts)
def test_codec_matches_tiktoken(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_across_unicode(codec, library):
    code_points = [cp for cp in range(0, 0x40000, 23) if not 0xD800 <= cp < 0xE000]
    text = " ".join(f"{chr(cp)}'s" for cp in code_points)
    assert codec.encode(pa.array([text]))[0].as_py() == library.encode_ordinary(text)


def test_equal_ranks_merge_leftmost_first():
    assert merge_bytes(b"aaa", {b"a": 0, b"aa": 1}) == [1, 0]


def test_matches_whole_token_unreachable_by_merges():
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)} | {b"abc": 300})
    assert codec.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [300],
        [97, 98, 99, 100],
    ]


def test_worker_cache_is_bounded_and_retains_hot_keys():
    cache, cache_misses = WorkerCache(10), []

    def compute_lengths(keys):
        cache_misses.extend(keys)
        return map(len, keys)

    for i in range(100):
        assert cache.values(["steady", f"{i:03}", "x" * 99], compute_lengths) == [
            6,
            3,
            99,
        ]
        assert len(cache) <= 22
    assert cache_misses.count("steady") == 1


def test_edge_case_texts_round_trip(spark, codec, library):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)),
        "token_ids",
        "ids",
    )
    rows = decode_tokens(encode_texts(docs, codec), codec).collect()
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(t or "") for t in EDGE_CASE_TEXTS
    ]
    assert [row.decoded for row in rows] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    assert {row.ids for row in rows} == {"theirs"}
    assert encode_texts(docs.limit(0), codec).collect() == []


def test_invalid_token_ids_decode_to_null(spark, codec):
    token_ids = pa.array([None, [], [0, None], [-1], [10**6]], pa.list_(pa.int32()))
    rows = decode_tokens(
        spark.createDataFrame(pa.table({"token_ids": token_ids})), codec
    ).collect()
    assert [row.decoded for row in rows] == [b"", b"", None, None, None]


def test_invalid_utf8_bytes_become_replacement_characters(spark, codec):
    # Synthetic text containing a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        decode_tokens(encode_texts(docs, codec), codec).first().decoded
        == "a�b".encode()
    )


def test_report_hashes_token_ids_and_decoded_text(spark, tiny, prose, library):
    for row in queries.bpe_round_trip(spark, tiny).collect():
        ids = library.encode_ordinary(prose[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(prose[row.doc_id].encode()).hexdigest()
