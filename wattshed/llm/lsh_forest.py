"""Candidate pair generation using an LSH forest of sorted MinHash signatures.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree builds its sort key from a different offset in
the signature, and sorting by that key puts the tree's leaves in order. All trees are sorted in a single range
shuffle, so a subtree of any size is distributed across as many tasks as needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattshed.llm.shingles import hash_sequences

_PATH_DIGITS = 7
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LSHForest:
    """MinHash LSH forest for finding candidate pairs of similar documents.

    Two sets with similarity ``s`` share the first ``min_depth`` values in at least one tree with probability
    ``1 - (1 - s ** min_depth) ** trees``. With the defaults, the miss rate is 5e-6 at similarity 0.75 and 5e-8
    at 0.8. A region is the shallowest subtree at ``min_depth`` or deeper with at most ``region_size`` leaves.
    """

    trees: int = 32
    min_depth: int = 4
    region_size: int = 8
    seed: int = 42

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=(self.trees * self.min_depth, 1), dtype="u4"
            )
            | 1
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a non-empty set of 64-bit hashes, with one minimum per permutation."""
        values = shingles.astype(np.uint32) | 1
        chunks = (
            values[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
        )
        return np.min(
            [(self._multipliers * chunk).min(axis=1) for chunk in chunks], axis=0
        ).tobytes()

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return a (``left``, ``right``, ``depth``) row for each candidate pair in each tree.

        The input needs ``doc_id`` and ``signature`` columns. Each leaf is paired with the other leaves in its
        region and with adjacent leaves that share at least ``min_depth`` values; ``depth`` is the common prefix
        length. A leaf that shares ``min_depth`` values with more leaves than it was paired with is in an
        oversized bucket, which is flagged by emitting a self-pair.
        """
        sort_columns = ("root", "path", "doc_id")
        leaves = signatures.select("doc_id", "signature").mapInArrow(
            self._leaves, "root long, path long, doc_id long"
        )
        sorted_leaves = leaves.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        return sorted_leaves.mapInArrow(self._walk, "left long, right long, depth long")

    def _leaves(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one leaf per document and tree.

        ``root`` hashes the tree index and its first ``min_depth`` values; ``path`` packs one byte per later value.
        """
        tree_ids = np.arange(self.trees)
        for batch in batches:
            values = np.frombuffer(
                b"".join(batch["signature"].to_pylist()), np.uint32
            ).reshape(len(batch), -1)
            digits = [
                values.take(
                    tree_ids * self.min_depth + depth, axis=1, mode="wrap"
                ).astype(np.uint64)
                for depth in range(self.min_depth + _PATH_DIGITS)
            ]
            roots = hash_sequences(
                [tree_ids.astype(np.uint64), *digits[: self.min_depth]]
            )
            paths = sum(
                (digit >> 1 & 255) << 8 * i
                for i, digit in enumerate(digits[self.min_depth :][::-1])
            )
            ids = np.repeat(batch["doc_id"].to_numpy(), self.trees)
            yield pa.record_batch(
                [roots.ravel().view("i8"), paths.ravel().view("i8"), ids],
                ["root", "path", "doc_id"],
            )

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs for one sorted partition.

        The first and last subtrees may continue in another partition, so they are flagged as oversized.
        """
        tail = np.empty((3, 0), np.int64)
        for batch in batches:
            roots, paths, ids = leaves = np.hstack(
                [tail, [column.to_numpy() for column in batch.columns]]
            )
            if not tail.size:
                yield _flag_oversized_bucket(ids[roots == roots[0]])
            yield from self._pair(roots, paths, ids)
            tail = leaves[:, roots == roots[-1]][:, -self.region_size :]
        yield _flag_oversized_bucket(tail[2])

    def _pair(
        self, roots: np.ndarray, paths: np.ndarray, ids: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        def compute_prefix_lengths(gap: int) -> np.ndarray:
            diff_bits = paths[:-gap] ^ paths[gap:]
            matching_digits = sum(diff_bits >> 8 * i == 0 for i in range(_PATH_DIGITS))
            return np.where(
                roots[:-gap] == roots[gap:], self.min_depth + matching_digits, 0
            )

        region_depths = np.full(len(ids), self.min_depth)
        split_depths = compute_prefix_lengths(self.region_size) + 1
        for shift in range(self.region_size + 1):
            depths_view = region_depths[shift : shift + len(split_depths)]
            np.maximum(depths_view, split_depths, out=depths_view)
        yield _flag_oversized_bucket(ids[region_depths > self.min_depth])
        for gap in range(1, max(self.region_size, 2)):
            prefix_lengths = compute_prefix_lengths(gap)
            left_indices = np.flatnonzero(
                prefix_lengths >= (self.min_depth if gap == 1 else region_depths[:-gap])
            )
            yield _pairs(
                ids[left_indices], ids[left_indices + gap], prefix_lengths[left_indices]
            )


def _pairs(ids_a: np.ndarray, ids_b: np.ndarray, depths: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [np.minimum(ids_a, ids_b), np.maximum(ids_a, ids_b), depths],
        ["left", "right", "depth"],
    )


def _flag_oversized_bucket(ids: np.ndarray) -> pa.RecordBatch:
    return _pairs(ids, ids, np.zeros(len(ids), np.int64))
