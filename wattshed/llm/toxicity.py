"""Toxicity scoring of deobfuscated documents.

From labelled documents, the model learns cue terms: words and word prefixes that indicate toxic text. Logistic
regression maps the count and density of these terms in the deobfuscated text to a score. Scoring is a map-only
operation.
"""

from collections import Counter

import ahocorasick
import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattshed.llm.columns import batched_udf, sanitize_text
from wattshed.llm.deobfuscation import Deobfuscator
from wattshed.llm.shuffles import labelled_sample, materialize

TOXICITY_THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 12_000

_STEM_LENGTHS = range(3, 8)
_MAX_FEATURE_LENGTH = 40
_MAX_CANDIDATE_FEATURES = 20_000
_MAX_VOTES = _FEWEST_DOCUMENTS = 3
# Minimum log-likelihood ratio of a term's toxic rate against the base rate across documents.
_MIN_EVIDENCE = 10.0
_REGULARIZATION = 0.05


class ToxicityModel:
    """A toxicity classifier made up of a deobfuscation model, term weights and logistic regression coefficients."""

    def __init__(
        self,
        deobfuscator: Deobfuscator,
        term_weights: dict[str, float],
        coefficients: np.ndarray,
    ):
        self.deobfuscator = deobfuscator
        self.cues = term_weights
        self.coefficients = coefficients
        self._matcher = _matcher(term_weights)

    def score(self, text: str) -> float:
        """Return the probability that the full text is toxic."""
        restored = self.deobfuscator.restore(text)
        hits = sum(_find_matches(self._matcher, restored))
        return float(_sigmoid(_build_features(hits, len(restored)) @ self.coefficients))

    def scores(self, text: str = "text") -> Column:
        """Return a column of toxicity scores for the ``text`` column. Nulls are scored as empty strings."""
        return batched_udf(self.score, "double")(sanitize_text(text))


def is_test_doc(id_column: str = "doc_id") -> Column:
    """Return a predicate that selects the third of the IDs held out for testing."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Fit the deobfuscator on all documents and the classifier on up to ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Null labels are ignored and examples are deduplicated. Without
    labelled documents, no terms are learned and every score is 0.5.
    """
    deobfuscator = Deobfuscator.fit(documents)
    sample = labelled_sample(documents, labels, "toxic", max_examples).distinct()
    restore_udf = batched_udf(deobfuscator.restore, "string")
    examples = materialize(
        sample.withColumn("text", restore_udf(sanitize_text("text"))),
        "toxicity-examples",
    )
    candidates = _get_candidate_terms(examples)

    matcher = _matcher({row.cue: term_id for term_id, row in enumerate(candidates)})
    match_udf = batched_udf(lambda text: _find_matches(matcher, text), "array<int>")
    table = examples.select(
        "label", F.length("text").alias("size"), match_udf("text").alias("cues")
    ).toArrow()
    is_toxic = table["label"].to_numpy()
    row_ids = pc.list_parent_indices(table["cues"]).to_numpy()
    term_ids = pc.list_flatten(table["cues"]).to_numpy()
    terms = _select_terms(
        candidates, row_ids[is_toxic[row_ids]], term_ids[is_toxic[row_ids]]
    )

    weights = np.array([terms.get(row.cue, 0.0) for row in candidates])
    hits = np.bincount(row_ids, weights[term_ids], len(is_toxic))
    return ToxicityModel(
        deobfuscator,
        terms,
        _fit_logistic(_build_features(hits, table["size"].to_numpy()), is_toxic),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add or replace the columns ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    The score depends only on the text, so duplicates score the same. Null or empty text is scored as having no
    matching terms.
    """
    scored = documents.withColumn("score", model.scores())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(model.scores() < threshold)


def _extract_term_counts(text: str) -> list[tuple[str, int]]:
    """Return the words and prefixes in deobfuscated text, each with a capped count of distinct matching words.

    Spaces in a term mark word boundaries.
    """
    words = [f" {word} " for word in set(text.split())]
    term_counts = Counter(word for word in words if len(word) <= _MAX_FEATURE_LENGTH)
    for stem_length in _STEM_LENGTHS:
        term_counts.update(
            [word[: stem_length + 1] for word in words if len(word) > stem_length + 1]
        )
    return [(term, min(count, _MAX_VOTES)) for term, count in term_counts.items()]


def _get_candidate_terms(examples: DataFrame) -> list[Row]:
    """Return ``cue``, toxic ``share`` and ``evidence`` for terms strongly associated with toxicity, strongest first."""
    prior = examples.agg((F.count_if("label") + 0.5) / (F.count("*") + 1)).first()[0]
    terms = examples.select(
        "label",
        F.explode(batched_udf(_extract_term_counts, "map<string,int>")("text")).alias(
            "cue", "votes"
        ),
    )
    counts = terms.groupBy("cue").agg(
        F.expr("sum(if(label, votes, 0)) AS toxic"),
        F.expr("sum(if(label, 0, votes)) AS clean"),
        F.count_if("label").alias("toxic_documents"),
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    share = (toxic + prior / 4) / (toxic + clean + 1 / 4)
    evidence = toxic * F.log(share / prior) + clean * F.log((1 - share) / (1 - prior))
    frequent = counts.filter(F.col("toxic_documents") >= _FEWEST_DOCUMENTS)
    significant = frequent.filter(
        (evidence >= _MIN_EVIDENCE) & (share >= prior + (1 - prior) / 4)
    )
    # Break ties in favour of the longest prefix, since a prefix also matches the word's other forms.
    ranked = significant.orderBy(
        evidence.desc(), F.col("cue").endswith(" "), F.length("cue").desc(), "cue"
    )
    return (
        ranked.limit(_MAX_CANDIDATE_FEATURES)
        .select("cue", share.alias("share"), evidence.alias("evidence"))
        .collect()
    )


def _select_terms(
    candidates: list[Row], row_ids: np.ndarray, term_ids: np.ndarray
) -> dict[str, float]:
    """Select terms greedily, skipping those whose words or documents are already covered by stronger terms.

    Each selected term halves the weight of the toxic documents that contain it. This keeps benign words in a
    heavily duplicated toxic document from being selected. With few examples even the best term has weak evidence,
    so the threshold is lowered.
    """
    term_order = term_ids.argsort(kind="stable")
    postings = np.split(
        row_ids[term_order],
        term_ids[term_order].searchsorted(np.arange(1, len(candidates))),
    )
    doc_weights = np.ones(row_ids.max(initial=0) + 1)
    selected = {}
    covered_prefixes = set()
    for (term, share, evidence), matching_rows in zip(
        candidates, map(np.unique, postings)
    ):
        prefixes = [term[:end] for end in range(2, len(term) + 1)]
        if term in covered_prefixes or any(prefix in selected for prefix in prefixes):
            continue
        if evidence * doc_weights[matching_rows].mean() >= min(
            _MIN_EVIDENCE, candidates[0].evidence / 100
        ):
            selected[term] = share
            covered_prefixes.update(prefixes)
            doc_weights[matching_rows] /= 2
    return selected


def _matcher(term_values: dict) -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for term, value in term_values.items():
        matcher.add_word(term, value)
    matcher.make_automaton()
    return matcher


def _find_matches(matcher: ahocorasick.Automaton, text: str) -> list:
    return [value for _, value in matcher.iter(f" {text} ")] if len(matcher) else []


def _build_features(
    hits: np.ndarray | float, text_length: np.ndarray | int
) -> np.ndarray:
    return np.array(
        [
            np.ones_like(hits),
            np.log1p(hits),
            np.log1p(1000 * hits / (text_length + 100)),
        ]
    ).T


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ coefficients)
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _REGULARIZATION * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - _REGULARIZATION * coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients.round(9)
