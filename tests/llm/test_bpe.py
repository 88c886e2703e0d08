"""Test that BPE encoding matches tiktoken and round-trips through decoding."""

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from streamtable.llm import bpe
from streamtable.llm.plans import RANK_FILE, token_round_trip
from tests.comparing import assert_rows, get_executed_plan, read_dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(RANK_FILE)


def make_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **options).encode_ordinary


def encode_chunks(chunks, vocabulary):
    return [
        ids
        for batch in bpe.Encoder(vocabulary).encode(chunks)
        for ids in batch.to_pylist()
    ]


@pytest.mark.parametrize("rank_file", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_and_long_texts_round_trip(spark, rank_file):
    vocabulary = bpe.Vocabulary.load(rank_file)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's  I'LL\r\n\n 12 ٣ 漢字\x1c\x85\xa0 ",
        "a" * 300_001,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("etaoin", "-=_.", " \na1'é")
    ]
    encoded = bpe.encode(
        with_conflicting_columns(make_documents(spark, texts), "token_ids", "decoded"),
        vocabulary,
    )
    expected = [
        (make_tiktoken_encoder(vocabulary)(text or ""), (text or "").encode())
        for text in texts
    ]
    result = bpe.decode(encoded, vocabulary).select(
        "doc_id", "token_ids", "decoded", "row"
    )
    assert_rows(result, [(n, *row, "mine") for n, row in enumerate(expected)])


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), max_size=25, unique=True),
    st.lists(st.text("aab ", max_size=60), min_size=1, max_size=5),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    all_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    vocabulary = bpe.Vocabulary(
        {token: 3 * rank for rank, token in enumerate(all_tokens)}
    )
    expected = list(map(make_tiktoken_encoder(vocabulary), texts))
    assert encode_chunks([texts], vocabulary) == expected


@pytest.mark.parametrize(
    "chunks_per_pool, pass_bytes", [(1, 10**6), (4, 500), (99, 10**6)]
)
def test_token_ids_are_independent_of_pool_and_pass_size(
    monkeypatch, vocabulary, chunks_per_pool, pass_bytes
):
    monkeypatch.setattr(bpe, "_CHUNKS_PER_POOL", chunks_per_pool)
    monkeypatch.setattr(bpe, "_PASS_BYTES", pass_bytes)
    chunks = [[generate_text(n % 3, 100), "", f"a|b || {n}"] for n in range(6)]
    chunks += [[""], [" the"], ["z" * 5000, " ba" * 100_000, "last"]]
    expected = list(map(make_tiktoken_encoder(vocabulary), sum(chunks, [])))
    assert encode_chunks(chunks, vocabulary) == expected


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    cases = [
        ([64, 65], b"ab"),
        ([], b""),
        (None, None),
        ([64, None], None),
        ([-1], None),
    ]
    cases.append(([10**6], None))
    ids_df = spark.createDataFrame(
        [case[:1] for case in cases], "token_ids array<int>"
    ).coalesce(1)
    assert [tuple(row) for row in bpe.decode(ids_df, vocabulary).collect()] == cases


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_plan_hashes_ids_and_bytes_without_shuffle(spark, sample_dir, vocabulary):
    encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc in read_dataset(sample_dir, "documents"):
        ids = encode(doc["text"])
        hash_inputs = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        digests = [hashlib.sha256(content).hexdigest() for content in hash_inputs]
        expected.append((doc["doc_id"], len(ids), *digests))
    result = token_round_trip(spark, sample_dir)
    assert_rows(result, expected)
    assert "Exchange" not in get_executed_plan(result)
