"""Byte-level byte-pair encoding (BPE) and decoding using a table of merge ranks.

Both are row-wise transformations and need no shuffle. The distinct pre-tokens in a batch are processed together
in rank order, so runtime is nearly linear in their total bytes, even for very long pre-tokens.
"""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.errors import MissingInputError
from wattshed.llm.columns import limit_arrow_batch_size, sanitize_text

# Pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = np.iinfo(np.int32).max
_BOUNDARY_BYTE = 256
_MAX_CACHE_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-rank mapping and its pre-tokenization pattern. Ranks also serve as token IDs."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(
        cls, filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> "Vocabulary":
        """Read a file with one base64 token and rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise MissingInputError(
                f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
            )
        lines = map(bytes.split, Path(directory, filename).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )


class RankQueue:
    """A bucket priority queue of positions by rank. A hierarchical bitmap of 64-bit words tracks non-empty buckets."""

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._rank_type = np.min_scalar_type(size)
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = (size + 63) >> 6
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position by rank, skipping positions with no rank."""
        indices = (ranks != _NO_RANK).nonzero()[0]
        if not len(indices):
            return
        indices = indices[ranks[indices].astype(self._rank_type).argsort(kind="stable")]
        ranks = ranks[indices]
        positions = positions[indices]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], None]):
            index = int(ranks[start])
            self._buckets.setdefault(index, []).append(positions[start:end])
            for words in self._levels:
                words[index >> 6] |= 1 << (index & 63)
                index >>= 6

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions, following the lowest set bit at each level."""
        rank = 0
        for words in reversed(self._levels):
            rank = (rank << 6) + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index >>= 6
            words[index] &= words[index] - 1
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank), dtype=np.intp)


class Encoder:
    """Batch BPE encoder. Within each pre-token, adjacent pairs are merged by lowest rank, leftmost first."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        self._pattern = regex.compile(vocabulary.pattern)
        self._known_pieces = pa.array(ranks, pa.binary())
        self._known_ids = pa.array(zip(ranks.values()), pa.list_(pa.int32()))
        self._border = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [*(ranks[bytes([byte])] for byte in range(256)), self._border], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_RANK)]
        ).T.copy()
        self._byte_pair_ranks = self._rank_of(
            self._byte_ids[:, None], self._byte_ids
        ).astype(np.int32)
        self._part_of_lower_rank = {
            token_id
            for pair, rank in merges
            for token_id in divmod(pair, 2**32)
            if rank < token_id
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token IDs for each text."""
        split_texts = [
            pa.array(self._pattern.findall(text, concurrent=False), pa.string())
            for text in texts.to_pylist()
        ]
        pieces = (
            pa.chunked_array(split_texts, pa.string())
            .combine_chunks()
            .dictionary_encode()
        )
        ids = self._ids_of(pieces.dictionary.cast(pa.binary())).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *map(len, split_texts)])), ids.values
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Look up each pre-token's IDs, running BPE only on those not in the vocabulary or cached by earlier batches."""
        cache_indices = pc.index_in(pieces, self._known_pieces)
        cache_misses = pieces.filter(cache_indices.is_null())
        ids = pa.concat_arrays([self._known_ids, self._merge(cache_misses)])
        indices = pc.replace_with_mask(
            cache_indices,
            cache_indices.is_null(),
            np.arange(len(self._known_ids), len(ids), dtype="i4"),
        )
        if ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_pieces, self._known_ids = (
                pa.concat_arrays([self._known_pieces, cache_misses]),
                ids,
            )
        return ids.take(indices)

    def _merge(self, pieces: pa.Array) -> pa.Array:
        """Apply BPE merges and return each pre-token's IDs.

        All pre-tokens share one linked list, separated by a sentinel that is never merged.
        """
        data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8).astype(np.int32)
        data = np.insert(
            data,
            np.append(0, np.cumsum(pc.binary_length(pieces).to_numpy())),
            _BOUNDARY_BYTE,
        )
        ids = self._byte_ids.take(data)
        pair_ranks = self._byte_pair_ranks[data[:-1], data[1:]]
        positions = np.arange(len(ids), dtype=np.int32)
        next_pos, prev_pos = positions + 1, positions - 1
        queue = RankQueue(self._border)
        queue.push(pair_ranks, positions)
        while queue:
            rank, queued = queue.pop()
            # Skip stale entries whose pair has changed since they were enqueued.
            starts = candidates = queued[pair_ranks[queued] == rank]
            if not len(candidates):
                continue
            candidates.sort()
            overlaps = next_pos[candidates[:-1]] == candidates[1:]
            if overlaps.any():
                indices = np.arange(len(candidates))
                starts = candidates[
                    (
                        indices
                        - np.maximum.accumulate(indices * np.append(True, ~overlaps))
                    )
                    % 2
                    == 0
                ]
            if len(candidates) > 1 and self._opens_lower_rank(
                rank, ids, starts, prev_pos, next_pos
            ):
                queue.push(pair_ranks[candidates[1:]], candidates[1:])
                starts = candidates[:1]
            removed = next_pos[starts]
            ends = next_pos[starts] = next_pos[removed]
            prev_pos[ends], ids[starts], ids[removed], pair_ranks[removed] = (
                starts,
                rank,
                _NO_RANK,
                _NO_RANK,
            )
            predecessors = prev_pos[starts]
            changed = np.concatenate(
                [
                    starts,
                    predecessors[:1],
                    predecessors[1:][predecessors[1:] != starts[:-1]],
                ]
            )
            pair_ranks[changed] = self._rank_of(ids[changed], ids[next_pos[changed]])
            queue.push(pair_ranks[changed], changed)
        ids = ids[ids != _NO_RANK]
        boundaries = np.flatnonzero(ids == self._border)
        offsets = boundaries - np.arange(len(boundaries))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids[ids != self._border]
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def _opens_lower_rank(
        self,
        rank: int,
        ids: np.ndarray,
        starts: np.ndarray,
        prev_pos: np.ndarray,
        next_pos: np.ndarray,
    ) -> bool:
        """Return whether any of these merges creates a lower-rank pair that takes priority over the remaining ones."""
        if rank not in self._part_of_lower_rank:
            return False
        ends = next_pos[next_pos[starts]]
        right_ranks = self._rank_of(
            rank,
            (
                np.append(ids[ends], rank)
                if (ends[:-1] == starts[1:]).any()
                else ids[ends]
            ),
        )
        return (
            min(right_ranks.min(), self._rank_of(ids[prev_pos[starts]], rank).min())
            < rank
        )


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Encode each full text as token IDs in ``output_column``, replacing any existing column with that name.

    Special tokens are not recognized. Null or empty text yields an empty list. Each row is encoded independently,
    including duplicates, and other columns are preserved.
    """
    limit_arrow_batch_size(df.sparkSession)
    encoder = Encoder(vocabulary)

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts)

    return df.withColumn(output_column, encode_batch(sanitize_text(text_column)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each list of token IDs to bytes in ``output_column``, replacing any existing column with that name.

    The output is binary because a partial token sequence may end mid-character. An empty list yields empty bytes.
    A null list, or one containing a null or unknown ID, yields null.
    """
    limit_arrow_batch_size(df.sparkSession)
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        in_range = pc.and_(
            pc.greater_equal(id_lists.values, 0), pc.less(id_lists.values, len(tokens))
        )
        pieces = tokens.take(pc.if_else(in_range, id_lists.values, None))
        joined = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, pieces), b"")
        return pc.if_else(id_lists.is_valid(), joined, None)

    return df.withColumn(output_column, decode_batch(ids_column))
