"""Tests for byte-pair encoding: parity with tiktoken and lossless round trips."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattshed.llm import bpe, queries
from wattshed.runtime import create_small_dataframe

VOCABULARY = bpe.Vocabulary.read()
ENCODER = bpe.Encoder(VOCABULARY)


def build_tiktoken_encoder(vocabulary):
    encoding_kwargs = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


REFERENCE_ENCODE = build_tiktoken_encoder(VOCABULARY)


def test_rank_queue_pops_lowest_rank_across_bitmap_words():
    queue = bpe.RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 63, 64]), np.arange(5))
    rank, positions = queue.pop()
    assert (rank, positions.tolist()) == (63, [3])
    queue.push(np.array([0, 64]), np.array([7, 8]))
    drained = [
        (rank, sorted(positions)) for rank, positions in (queue.pop() for _ in range(4))
    ]
    assert drained == [(0, [7]), (64, [1, 4, 8]), (4096, [2]), (299_999, [0])]
    assert not queue


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"])
            | st.sampled_from("ae t'sl\n\x1c\x850.")
        )
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(REFERENCE_ENCODE, texts)
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", "0123456789", " ", "=-", "語言"]
)
def test_encoding_matches_tiktoken_for_long_pre_token(alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=30_001))
    assert ENCODER.encode(pa.array([text])).to_pylist() == [REFERENCE_ENCODE(text)]


@pytest.mark.parametrize("seed", range(20))
def test_encoding_supports_arbitrary_merge_rank_order(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)})
    rng.shuffle(tokens)
    vocabulary = bpe.Vocabulary(
        {
            token: rank
            for rank, token in enumerate([bytes([b]) for b in range(256)] + tokens)
        }
    )
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(40)]
    assert bpe.Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(vocabulary), texts)
    )


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})


def test_round_trip_handles_edge_case_rows(documents):
    rows = [
        (0, None),
        (1, ""),
        *[(2, "<|endoftext|> é\x00😀")] * 2,
        (None, "xy" * 500_000),
    ]
    docs_df = documents(rows).withColumns(
        {"token_ids": F.lit("taken"), "decoded": F.lit(1), "extra": F.lit(7)}
    )
    result = bpe.decode(bpe.encode(docs_df, VOCABULARY), VOCABULARY).collect()
    assert [(row.doc_id, row.decoded.decode(), row.extra) for row in result] == [
        (doc_id, text or "", 7) for doc_id, text in rows
    ]
    assert [row.token_ids for row in result[:3]] == [
        [],
        [],
        REFERENCE_ENCODE(rows[2][1]),
    ]
    assert bpe.decode(bpe.encode(documents([]), VOCABULARY), VOCABULARY).collect() == []


def test_out_of_vocabulary_ids_decode_to_null(spark):
    token_id_lists = [[64], None, [64, None], [-1], [50_256], []]
    decoded_df = bpe.decode(
        create_small_dataframe(
            spark, [[ids] for ids in token_id_lists], "token_ids array<int>"
        ).coalesce(1),
        VOCABULARY,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample_dir, sample_texts):
    def build_expected_summary(text):
        ids = REFERENCE_ENCODE(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = {
        row[0]: row[1:] for row in queries.token_round_trip(spark, sample_dir).collect()
    }
    assert result == {
        doc_id: build_expected_summary(text) for doc_id, text in sample_texts.items()
    }
