"""Tests that the backtracking encoder matches merge-based BPE and that decoding restores the input."""

import os
import random
import struct
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from aeroledger.llm import bpe, queries
from tests.llm.corpora import EDGE_CASE_ROWS, has_extra_columns, table
from tests.support.data import to_rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x1c\x85\u00a0\u2003\u2028\u3000'.,!<|>as1é中🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def codec():
    return bpe.read_codec()


@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=20
        ).map("".join),
        max_size=4,
    )
)
@settings(max_examples=400, deadline=None)
def test_encode_matches_library_and_round_trips(codec, library_tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == texts


@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
@settings(deadline=None)
def test_decode_matches_library(codec, library_tokenizer, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_tokenizer.decode(ids, skip_special_tokens=False)
    ]


@given(st.randoms(use_true_random=False), st.text("ab", max_size=30))
@settings(max_examples=150, deadline=None)
def test_encode_matches_naive_bpe_for_random_merges(rng, text):
    tokens, merges = ["a", "b"], []
    for _ in range(12):
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    ids = {
        token: token_id
        for token_id, token in enumerate([*ByteLevel.alphabet(), *tokens[2:]])
    }
    merged = list(text)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(merged))
        if pair in merges
    ]:
        i = min(candidates)[1]
        merged[i : i + 2] = [merged[i] + merged[i + 1]]
    assert bpe.BytePairCodec(ids, merges, {}).encode(pa.array([text])).to_pylist() == [
        [ids[part] for part in merged]
    ]


@pytest.mark.parametrize(
    "alphabet", ["etaoinshrdlu", "a", "=-", " ", "中文字", "0123456789"]
)
def test_encode_matches_library_for_long_pretokens(codec, library_tokenizer, alphabet):
    texts = [
        " " + "".join(random.Random(size).choices(alphabet, k=size))
        for size in (254, 255, 256, 257, 700, 20_000)
    ]
    ids = codec.encode(pa.array(texts)).to_pylist()
    assert ids == [
        library_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_special_token_is_not_matched_across_texts(codec):
    assert (
        50256 not in codec.encode(pa.array(["<|endof", "text|>"])).flatten().to_pylist()
    )


def test_decode_ignores_nulls_and_invalid_ids(codec):
    assert codec.decode(
        pa.array([None, [None, 64, -3]], pa.list_(pa.int32()))
    ).to_pylist() == ["", "a"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_codec(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_edge_case_and_long_rows_round_trip(spark, tokenizer, library_tokenizer):
    docs = table(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, "ab" * 100_000),
            (2, " " * 5000 + "x" + " word." * 50_000),
        ],
    )
    decoded_rows = to_rows(
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer, text_col="decoded")
    )
    assert len(decoded_rows) == len(EDGE_CASE_ROWS) + 2
    for row in decoded_rows:
        assert (
            row["token_ids"]
            == library_tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == (row["text"] or "") and has_extra_columns(row)
    assert bpe.encode(docs.limit(0), tokenizer).count() == 0


def test_round_trip_query_digests_match_library(spark, sample, library_tokenizer):
    actual_by_id = {
        row["doc_id"]: row
        for row in to_rows(queries.token_round_trip(spark, sample.dir))
    }
    for doc in sample.rows("documents"):
        ids = library_tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        assert actual_by_id.pop(doc["doc_id"]) == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            "decoded_sha256": sha256((doc["text"] or "").encode()).hexdigest(),
        }
    assert not actual_by_id
