"""Tests for benchmark decontamination against a brute-force reference."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wattshed.llm import queries
from wattshed.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from wattshed.runtime import create_small_dataframe


def split_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force(texts, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(str(item_id))
    ngram_lengths = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        hit_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
        result[doc_id] = len(words), len(hit_positions), sorted(matched_item_ids)
    return result


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_finds_overlapping_ngrams_of_different_lengths(
    spark, documents, broadcast_bytes
):
    rng = random.Random(1)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "É", "7"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(size))
        for item_id, size in enumerate([0, 2, 3, 3, 4, 9, 9, 30, 4, 4, 5, 6])
    ]
    items += [items[5], (100, items[5][1]), (101, None)]
    texts = dict(
        enumerate(
            [
                None,
                "",
                "...",
                *map(generate_text, [1, 2, 3, 127, 128, 129, 131, 256, 20_000]),
            ]
        )
    )
    contamination_df = find_contamination(
        documents(texts.items()), make_benchmark_df(spark, items), 4, broadcast_bytes
    )
    assert {
        r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination_df.collect()
    } == brute_force(texts, items, 4)


def test_removes_only_contaminated_documents_or_spans(spark, documents):
    benchmark_df = make_benchmark_df(
        spark, [(1, "one two three four"), (None, "nameless")]
    )
    rows = [
        (1, "Keep: ONE two, three four. Keep\ntoo"),
        (1, "clean"),
        (2, None),
        (3, "one two"),
        (3, "one two"),
    ]
    rows += [(None, "nameless"), (None, ""), (4, "two three four and (nameless)")]
    docs_df = documents(rows).withColumns(
        {name: F.lit("taken") for name in ("spans", "_spans", "words", "gram")}
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, window=3)
    assert clean_df.columns == docs_df.columns
    clean_texts = ["", "clean", "one two", "one two"]
    assert [row.text for row in clean_df.orderBy("text").collect()] == [
        None,
        *clean_texts,
    ]
    decontaminated_rows = (
        remove_contaminated_spans(docs_df, benchmark_df, window=3)
        .orderBy("text")
        .collect()
    )
    assert [row.text for row in decontaminated_rows] == [
        None,
        *sorted([*clean_texts, "", "Keep: Keep\ntoo", "and ("]),
    ]


def test_handles_long_text_with_many_disjoint_matches(spark, documents):
    n_repeats = 100_000
    docs_df = documents(["one two three kept " * n_repeats])
    benchmark_df = make_benchmark_df(spark, [(1, "one two"), (2, "two three")])
    result = find_contamination(docs_df, benchmark_df).first()
    assert (result.n_words, result.n_hit, result.item_ids) == (
        4 * n_repeats,
        3 * n_repeats,
        ["1", "2"],
    )
    assert result.spans == [(start, start + 3) for start in range(0, 4 * n_repeats, 4)]
    assert (
        remove_contaminated_spans(docs_df, benchmark_df).first().text
        == "kept " * n_repeats
    )


def test_handles_empty_tables(spark, documents):
    assert (
        find_contamination(
            documents([]), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(["a b"]), make_benchmark_df(spark, [])).count() == 1
    )


def test_query_matches_brute_force_without_python_workers(
    spark, sample_dir, sample_texts
):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert {row[0]: row[1:] for row in overlap_df.collect()} == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in brute_force(
            sample_texts, items
        ).items()
    }
    plan = overlap_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search("Python|Arrow|Pandas", plan)
