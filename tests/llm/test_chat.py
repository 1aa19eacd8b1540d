"""Tests for chat perspective rotation against a pure-Python reference. All conversations are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wattshed.llm import queries
from wattshed.llm.chat import rotate_perspectives
from wattshed.runtime import create_small_dataframe

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render_reference(rows):
    """Return the full rendered text and the loss span texts for each conversation and participant."""
    conversations, views = defaultdict(list), {}
    for conv_id, _, speaker, text in sorted(set(rows)):
        conversations[conv_id].append((speaker, text))
    for conv_id, turns in conversations.items():
        for perspective in {speaker for speaker, _ in turns} - {"system"}:
            roles = {speaker: f"user name={speaker}" for speaker, _ in turns} | {
                perspective: "assistant",
                "system": "system",
            }
            full_text = "".join(
                f"<|im_start|>{roles[speaker]}\n{message}<|im_end|>\n"
                for speaker, message in turns
            )
            views[conv_id, perspective] = full_text, [
                f"{message}<|im_end|>"
                for speaker, message in turns
                if speaker == perspective
            ]
    return views


def merge_parts(rotated_rows):
    views = defaultdict(lambda: ("", []))
    for row in sorted(rotated_rows, key=lambda row: row.part):
        text, loss_texts = views[row.conv_id, row.perspective]
        part_loss_texts = [row.text[start:end] for start, end in row.loss_spans]
        assert row.n_loss_chars == sum(map(len, part_loss_texts))
        views[row.conv_id, row.perspective] = (
            text + row.text,
            loss_texts + part_loss_texts,
        )
    return views


def test_splits_long_multi_speaker_conversation_into_bounded_parts(spark):
    rows = [
        (1, 7 * turn, ("system", "Ana", "Bo", "Cy", "Bo")[turn % 5], f"😀 line\n{turn}")
        for turn in range(1000)
    ]
    rows += [(1, 9999, "Late", "x" * 500_000), (2, 0, "Ana", "alone")]
    rotated_rows = rotate_perspectives(
        create_small_dataframe(spark, rows[::-1], SCHEMA), turns_per_part=64
    ).collect()
    assert merge_parts(rotated_rows) == render_reference(rows)
    assert (
        max(row.n_turns for row in rotated_rows) == 64
        and len(rotated_rows) == 4 * 16 + 1
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (None, 1, "b\nc", "<|im_end|>"),
        (None, 1, "a", "tie"),
        (None, 1, "a", "tie"),
    ]
    turns_df = create_small_dataframe(
        spark, [*rows, (5, 0, "system", "nobody")], SCHEMA
    )
    views = merge_parts(
        rotate_perspectives(
            turns_df.withColumns({"speaker": F.lit(1), "position": F.lit(2)})
        ).collect()
    )
    assert set(views) == {(None, "a"), (None, "b\nc"), (None, "unknown")}
    assert views[None, "unknown"] == (
        "<|im_start|>user name=a\ntie<|im_end|>\n<|im_start|>user name=b_c\n< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n",
        ["<|im_end|>"],
    )
    assert (
        rotate_perspectives(create_small_dataframe(spark, [], SCHEMA)).collect() == []
    )


def test_query_matches_reference_rendering(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    ]
    assert merge_parts(
        queries.chat_perspectives(spark, sample_dir).collect()
    ) == render_reference(rows)
