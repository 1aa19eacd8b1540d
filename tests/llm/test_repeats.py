"""Tests for suffix arrays and exact substring deduplication against a brute-force reference."""

import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattshed.llm import queries
from wattshed.llm.anchors import split_into_segments
from wattshed.llm.induced_sorting import permuted_lcp, suffix_array
from wattshed.llm.repeats import remove_repeats


def brute_force(texts, length):
    """Return the deduplicated bytes and the number of removed spans for each document id."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result[doc_id] = kept_bytes, (b"\0" + removed_mask).count(b"\0\1")
    return result


def collect_dedup_results(docs_df, **options):
    rows = remove_repeats(docs_df, **options).collect()
    return {row.doc_id: (row.kept_bytes, len(row.removed_spans)) for row in rows}


@settings(max_examples=300, deadline=None)
@given(
    st.binary()
    | st.lists(st.sampled_from([b"a", b"ab", b"aab", b"\0", b"\xff"]), max_size=90).map(
        b"".join
    )
)
def test_suffix_array_and_lcp_match_brute_force(data):
    suffix_offsets = suffix_array(data)
    assert suffix_offsets.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [b"", *(data[start:] for start in suffix_offsets)]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert permuted_lcp(data, suffix_offsets)[suffix_offsets].tolist() == expected


@pytest.mark.parametrize("anchor_length", [5, 17, 20])
def test_segments_cover_each_window_once_and_are_batch_independent(anchor_length):
    rng = random.Random(2)
    texts = [
        bytes(rng.choices(b"abc", k=size)) for size in (0, 19, 20, 70_000, 300, 140_000)
    ] + [b"ab" * 2000]
    batch_segments = split_into_segments(pa.array(texts), 20, anchor_length)
    for row_index, text in enumerate(texts):
        row_segments = split_into_segments(pa.array([text]), 20, anchor_length)
        assert [
            field[batch_segments.rows == row_index].tolist()
            for field in batch_segments[1:]
        ] == [field.tolist() for field in row_segments[1:]]
        window_offsets = [
            start + step
            for start, n_windows in zip(row_segments.offsets, row_segments.windows)
            for step in range(n_windows)
        ]
        assert window_offsets == list(range(len(text) - 19))


def test_small_shards_and_skewed_anchors_match_brute_force(documents):
    rng = random.Random(3)
    phrases = [
        "".join(rng.choices("abé ", k=size)) for size in (9, 12, 18, 21, 22, 23, 30, 60)
    ]

    def generate_text():
        return "".join(
            rng.choice(phrases) + "".join(rng.choices("xyz", k=rng.randrange(6)))
            for _ in range(6)
        )

    texts = {
        doc_id: generate_text() for doc_id in rng.sample(range(-500, 500), 150)
    } | {700: "q" * 3000, 701: "rs" * 13}
    docs_df = documents(texts.items()).repartition(3)
    assert collect_dedup_results(
        docs_df, length=24, shard_bytes=4000, crowded_segments=3
    ) == brute_force(texts, 24)


def test_handles_edge_case_rows(documents):
    passage = "".join(random.Random(4).choices("abcdefgh", k=300))
    long_text = "".join(random.Random(5).choices("abcdefgh", k=400_000))
    rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, passage[:99] + "!"),
    ]
    rows += [
        (5, f"<{passage[:100]}>"),
        (6, "a" * 101),
        (7, long_text + "|" + long_text),
    ]
    docs_df = documents(rows).withColumns(
        {name: F.lit("taken") for name in ("kept_bytes", "_spans", "start", "data")}
    )
    result = remove_repeats(docs_df).orderBy("doc_id").collect()
    assert [
        (row.kept_bytes.decode(), [tuple(span) for span in row.removed_spans])
        for row in result
    ] == [
        *[(passage, [])] * 3,
        *[("", [])] * 2,
        (passage[:99] + "!", []),
        ("<>", [(1, 101)]),
        ("a", [(1, 101)]),
        (long_text + "|", [(400_001, 800_001)]),
    ]
    assert {(row["_spans"], row.start, row.data) for row in result} == {("taken",) * 3}
    assert collect_dedup_results(documents([])) == {}


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    byte_lengths = {doc_id: len(text.encode()) for doc_id, text in sample_texts.items()}
    assert {
        row[0]: row[1:]
        for row in queries.repeated_passages(spark, sample_dir).collect()
    } == {
        doc_id: (
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, n_spans) in brute_force(sample_texts, 100).items()
    }
