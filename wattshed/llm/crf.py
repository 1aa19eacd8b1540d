"""A linear-chain conditional random field (CRF) that classifies items as content or boilerplate.

Based on Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). Each item is a list of feature names.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLE_TYPE = "array<struct<features:array<string>,is_content:boolean>>"
MAX_TRAINING_CHUNKS = 2_000

_CHUNK_SIZE = 64
_TRAINING_STEPS = 70


@dataclass(frozen=True)
class LinearChainCRF:
    """Feature weights for the content label and transition scores between labels."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, items: Iterable[Iterable[str]]) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. True means content, and ties resolve to content."""
        (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
            self.transitions
        )
        backpointers = []
        boilerplate_score = 0.0
        content_score = 0.0
        for features in items:
            if backpointers:
                backpointers.append(
                    (
                        content_score + to_boilerplate
                        >= boilerplate_score + stay_boilerplate,
                        content_score + stay_content >= boilerplate_score + to_content,
                    )
                )
                boilerplate_score, content_score = max(
                    content_score + to_boilerplate, boilerplate_score + stay_boilerplate
                ), max(content_score + stay_content, boilerplate_score + to_content)
            else:
                backpointers.append((False, False))
            content_score += sum(map(self.weights.get, features, repeat(0.0)))
        labels = []
        label = content_score >= boilerplate_score
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_crf(
    examples_df: DataFrame,
    max_chunks: int = MAX_TRAINING_CHUNKS,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF to a column of labelled ``EXAMPLE_TYPE`` sequences by maximising the L2-regularised likelihood.

    Sequences are split into chunks of up to 64 items, and the ``max_chunks`` chunks with the smallest hashes are
    collected to the driver. Chunks are concatenated for training so the model also sees transitions between
    different kinds of text. With no examples, the model labels everything as content.
    """
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("items"), F.lit(1)), F.lit(_CHUNK_SIZE)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("items", start, _CHUNK_SIZE)
    )
    chunks_df = examples_df.toDF("items").select(F.explode_outer(chunks).alias("run"))
    items = (
        chunks_df.orderBy(F.xxhash64("run"))
        .limit(max_chunks)
        .toArrow()["run"]
        .combine_chunks()
        .flatten()
    )
    if not len(items):
        return LinearChainCRF({}, [[0.0, 0.0], [0.0, 0.0]])
    feature_names = items.field("features").flatten().dictionary_encode()
    feature_ids = feature_names.indices.to_numpy().astype(np.intp)
    item_indices = pc.list_parent_indices(items.field("features")).to_numpy()
    # Each column is one chain; the last is padded by wrapping around to the first items.
    chains = np.resize(
        np.arange(len(items)), (-(-len(items) // _CHUNK_SIZE), _CHUNK_SIZE)
    ).T.copy()
    labels = np.asarray(items.field("is_content"), int)[chains]
    observed_transitions = np.bincount(
        (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        scores = np.bincount(item_indices, params[4:][feature_ids], len(items))
        content_probs, expected_transitions = _forward_backward(
            scores[chains], params[:4].reshape(2, 2)
        )
        residuals = np.bincount(chains.ravel(), (labels - content_probs).ravel())
        return (
            np.append(
                observed_transitions - expected_transitions.ravel(),
                np.bincount(feature_ids, residuals[item_indices]),
            )
            - l2_penalty * params
        )

    # Rprop: each parameter's step size grows while its gradient keeps the same sign and shrinks when the sign flips.
    params = np.zeros(4 + len(feature_names.dictionary))
    step_sizes = np.full(len(params), 0.05)
    prev_signs = np.zeros(len(params))
    for _ in range(_TRAINING_STEPS):
        signs = np.sign(compute_gradient(params))
        flipped = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes * np.where(flipped, 0.5, np.where(signs == prev_signs, 1.2, 1)),
            1,
        )
        prev_signs = np.where(flipped, 0, signs)
        params += prev_signs * step_sizes
    weights = dict(zip(feature_names.dictionary.to_pylist(), params[4:].tolist()))
    return LinearChainCRF(weights, params[:4].reshape(2, 2).tolist())


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to compute each item's marginal content probability and the expected transition counts."""
    factors = np.exp(transitions)
    emissions = np.stack([np.ones_like(scores), np.exp(scores.clip(-50, 50))], axis=1)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(1, len(scores)):
        forward[t] *= factors.T @ (forward[t - 1] / forward[t - 1].sum(axis=0))
        next_scores = emissions[-t] * backward[-t]
        backward[-t - 1] = factors @ (next_scores / next_scores.sum(axis=0))
    unary = forward * backward
    pairwise = (
        forward[:-1, :, None] * factors[:, :, None] * (emissions * backward)[1:, None]
    )
    return unary[:, 1] / unary.sum(axis=1), (
        pairwise / pairwise.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=(0, 3))
