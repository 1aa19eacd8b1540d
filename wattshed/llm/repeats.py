"""Exact substring deduplication across a corpus, using suffix arrays over size-bounded shards.

Every occurrence of a long byte string after the first is removed. Data is sharded by content rather than by
document, so no match spans two shards:

1. Split texts into segments whose windows share an anchor. An anchor that occurs only once in the corpus cannot
   be part of a repeated window, so its segment is skipped. This check shuffles only the anchors.
2. Deduplicate identical segments before the shuffle, keeping the earliest, so many copies cost the same as one.
3. Send all segments with the same anchor to the same shard. Identical windows are adjacent in the shard's suffix
   array and have a long common prefix; all but the earliest are duplicates.
4. Re-split the segments of skewed anchors (those with too many distinct segments, such as common phrases) using
   longer anchors. The longest anchor is the window itself, which distinct segments never share.

Hashes are used only for partitioning. Matches are always determined by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.llm.anchors import split_into_segments
from wattshed.llm.columns import (
    batched_udf,
    limit_arrow_batch_size,
    unique_column_name,
    text_bytes,
    with_struct_fields,
)
from wattshed.llm.induced_sorting import permuted_lcp, suffix_array
from wattshed.llm.shuffles import salted_join, materialize
from wattshed.operators.joins import MAX_BROADCAST_HASHES

MIN_REPEAT_BYTES = 100
SHARD_BYTES = 2**20
SKEW_THRESHOLD_SEGMENTS = 1_000

_MAX_WINDOW_BYTES = 2**14
_POSITION_COLUMNS = ("doc_id", "text_hash", "start")
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def remove_repeats(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    shard_bytes: int = SHARD_BYTES,
    crowded_segments: int = SKEW_THRESHOLD_SEGMENTS,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by integer ``doc_id``, then by start offset within the text. They may overlap, never
    cross document boundaries, and are detected in the original input. ``shard_bytes`` and ``crowded_segments``
    (the skew threshold, in segments per anchor) limit per-task memory and do not affect the result.

    Adds ``kept_bytes`` (the remaining UTF-8 bytes, possibly split mid-character) and ``removed_spans`` (merged,
    end-exclusive byte ranges) to every row, replacing existing columns with those names. A null or empty text has
    zero bytes. Rows with the same id and text are treated as one document and get the same result; different
    texts with the same id are ordered by hash. Rows with a null id are not compared and have nothing removed.
    """
    if not 1 <= length <= _MAX_WINDOW_BYTES:
        raise ValueError(f"length must be from 1 to {_MAX_WINDOW_BYTES} bytes.")
    limit_arrow_batch_size(documents.sparkSession)
    data = text_bytes("text")
    chunks = documents.filter(
        F.col("doc_id").isNotNull() & (F.length(data) >= length)
    ).select(
        F.col("doc_id").cast("long"),
        F.xxhash64(data).alias("text_hash"),
        F.lit(0).cast("long").alias("start"),
        data.alias("data"),
    )
    id_col, hash_col, spans_col = (
        unique_column_name(documents, name) for name in ("_id", "_text_hash", "_spans")
    )
    repeats = (
        _find_repeated_spans(chunks, length, shard_bytes, crowded_segments)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "end")))
        .toDF(id_col, hash_col, spans_col)
    )
    joined = documents.join(
        repeats,
        (F.col("doc_id") == F.col(id_col)) & (F.xxhash64(data) == F.col(hash_col)),
        "left",
    )
    remove_udf = batched_udf(
        _remove_spans, f"struct<kept_bytes:binary,removed_spans:{_SPANS_TYPE}>"
    )
    return with_struct_fields(
        joined, remove_udf(data, F.col(spans_col)["start"], F.col(spans_col)["end"])
    ).drop(id_col, hash_col, spans_col)


def _find_repeated_spans(
    chunks: DataFrame, length: int, shard_bytes: int, crowded_segments: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover exactly the repeated windows in ``chunks``."""
    span_dfs = []
    for anchor_length in sorted({max(length // 3, 1), max(length * 7 // 8, 1), length}):
        segments = materialize(
            _find_shared_segments(chunks, length, anchor_length), "segments"
        )
        deduped = segments.groupBy("anchor", "data").agg(
            F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
        )
        deduped = materialize(
            deduped.select("anchor", "place.*", "data"), "distinct-segments"
        )
        span_dfs.append(
            segments.select(*_POSITION_COLUMNS, "end").join(
                deduped, list(_POSITION_COLUMNS), "left_anti"
            )
        )
        non_skewed, chunks = (
            (deduped, None)
            if anchor_length == length
            else _split_skewed_anchors(deduped, crowded_segments)
        )
        span_dfs.append(
            non_skewed.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_search_shards, length=length, shard_bytes=shard_bytes),
                "doc_id bigint, text_hash bigint, start bigint, end bigint",
            )
        )
        if chunks is None:
            break
    return materialize(reduce(DataFrame.unionByName, span_dfs), "repeats")


def _find_shared_segments(
    chunks: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once. Collisions on the ``piece`` key only add false positives."""
    keyed = chunks.select(
        *_POSITION_COLUMNS,
        "data",
        F.col("doc_id").bitwiseXOR(F.shiftleft("start", 32)).alias("piece"),
    )
    anchors = keyed.select("piece", "data").mapInArrow(
        partial(_list_anchors, length=length, anchor_length=anchor_length),
        "anchor bigint, piece bigint, offset int, is_shared boolean",
    )
    shared_offsets = (
        anchors.withColumn(
            "occurrences", F.count("*").over(Window.partitionBy("anchor"))
        )
        .filter(F.col("is_shared") | (F.col("occurrences") > 1))
        .groupBy("piece")
        .agg(F.collect_set("offset").alias("offsets"))
    )
    return keyed.join(
        materialize(shared_offsets, "shared-anchors"), "piece"
    ).mapInArrow(
        partial(_copy_segments, length=length, anchor_length=anchor_length),
        "doc_id bigint, text_hash bigint, start bigint, end bigint, anchor bigint, data binary",
    )


def _split_skewed_anchors(
    segments: DataFrame, max_segments: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split segments into (non-skewed, skewed), where a skewed anchor has more than ``max_segments`` segments.

    The second element is ``None`` if no anchor is skewed.
    """
    skewed_anchors = materialize(
        segments.groupBy("anchor").count().filter(F.col("count") > max_segments),
        "crowded-anchors",
    )
    num_skewed = skewed_anchors.count()
    if not num_skewed:
        return segments, None
    if num_skewed <= MAX_BROADCAST_HASHES:
        with_counts = segments.join(F.broadcast(skewed_anchors), "anchor", "left")
    else:
        with_counts = salted_join(
            segments, skewed_anchors, "anchor", F.struct(*_POSITION_COLUMNS), "left"
        )
    return with_counts.filter(F.col("count").isNull()).drop(
        "count"
    ), with_counts.filter(F.col("count").isNotNull())


def _list_anchors(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield one anchor row per segment.

    An anchor that repeats within a batch is already known to be shared, so all but its first occurrence are salted.
    """
    for batch in batches:
        segments = split_into_segments(batch["data"], length, anchor_length)
        chunk_keys = batch["piece"].to_numpy()[segments.rows]
        _, first_indices, counts = np.unique(
            segments.anchors, return_index=True, return_counts=True
        )
        salts = np.arange(len(chunk_keys)) + (chunk_keys << 20)
        is_shared = np.ones(len(chunk_keys), bool)
        salts[first_indices], is_shared[first_indices] = (
            0,
            (counts > 1) | segments.holds_anchor_twice[first_indices],
        )
        columns = [
            segments.anchors + salts,
            chunk_keys,
            segments.offsets.astype(np.int32),
            is_shared,
        ]
        yield pa.record_batch(columns, ["anchor", "piece", "offset", "is_shared"])


def _copy_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = split_into_segments(batch["data"], length, anchor_length)
        shared_keys = (
            pc.list_parent_indices(batch["offsets"]).to_numpy() << 32
        ) + batch["offsets"].flatten().to_numpy()
        is_shared = np.isin(
            (segments.rows << 32) + segments.offsets, shared_keys, assume_unique=True
        )
        rows, starts = segments.rows[is_shared], segments.offsets[is_shared]
        ends = starts + segments.windows[is_shared] + length - 1
        texts = batch["data"].to_pylist()
        data = [
            texts[row][start:end]
            for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist())
        ]
        spans = _to_document_spans(batch, rows, starts, ends).append_column(
            "anchor", pa.array(segments.anchors[is_shared])
        )
        yield spans.append_column("data", pa.array(data, pa.binary()))


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group anchor-sorted segments into shards that end on anchor boundaries, and search each shard for repeats."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while True:
            anchors = pending["anchor"].to_numpy()
            limit_index = np.cumsum(
                pc.binary_length(pending["data"]).to_numpy()
            ).searchsorted(shard_bytes)
            end = anchors.searchsorted(
                anchors[min(limit_index, len(anchors) - 1)], "right"
            )
            if end == len(anchors):
                break
            yield _search_shard(pending[:end], length)
            pending = pending[end:]
    if pending is not None:
        yield _search_shard(pending, length)


def _search_shard(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the spans of consecutive windows that duplicate an earlier window in the shard."""
    segments = segments.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    data = b"".join(segments["data"].to_pylist())
    sizes = pc.binary_length(segments["data"]).to_numpy()
    ends = np.cumsum(sizes)
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)

    suffixes = suffix_array(data)
    group_ids = np.cumsum(permuted_lcp(data, suffixes)[suffixes] < length)
    is_window = suffixes + length <= ends[segment_ids[suffixes]]
    window_starts = suffixes[is_window]
    group_ids = group_ids[is_window]
    is_repeat = np.zeros(len(data), bool)
    is_repeat[window_starts] = True
    is_repeat[
        np.minimum.reduceat(
            window_starts, np.flatnonzero(np.diff(group_ids, prepend=0))
        )
    ] = False

    repeat_offsets = np.flatnonzero(is_repeat)
    is_run_start = np.diff(repeat_offsets + segment_ids[repeat_offsets], prepend=-2) > 1
    first_offsets = repeat_offsets[is_run_start]
    last_offsets = repeat_offsets[np.roll(is_run_start, -1)]
    rows = segment_ids[first_offsets]
    base_offsets = (ends - sizes)[rows]
    return _to_document_spans(
        segments,
        rows,
        first_offsets - base_offsets,
        last_offsets + length - base_offsets,
    )


def _to_document_spans(
    chunks: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert byte ranges relative to rows of ``chunks`` into document-relative ranges."""
    ids, hashes, base_offsets = (
        chunks[name].to_numpy()[rows] for name in _POSITION_COLUMNS
    )
    return pa.record_batch(
        [ids, hashes, base_offsets + starts, base_offsets + ends],
        [*_POSITION_COLUMNS, "end"],
    )


def _remove_spans(
    data: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[bytes, list[tuple[int, int]]]:
    kept_parts, removed_spans, covered_end = [], [], 0
    for start, end in sorted(zip(starts or (), ends or ())):
        if removed_spans and start <= covered_end:
            start = removed_spans.pop()[0]
        else:
            kept_parts.append(data[covered_end:start])
        covered_end = max(covered_end, end)
        removed_spans.append((start, covered_end))
    return b"".join(kept_parts) + data[covered_end:], removed_spans
