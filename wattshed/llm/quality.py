"""Document quality filtering based on the fraction of text that a line classifier labels as content.

A conditional random field (CRF) labels a document's lines jointly, so short lines are classified in the context
of their neighbours. Metrics and labels are computed in a single map over the rows.
"""

import re
import string
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.columns import batched_udf, sanitize_text, with_struct_fields
from wattshed.llm.crf import EXAMPLE_TYPE, LinearChainCRF, fit_crf
from wattshed.llm.shuffles import labelled_sample

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
MAX_TRAINING_DOCUMENTS = 2_000

_REPEAT_WORDS = 8
_SYMBOLS = b"#*$%&|<>"
_CHARACTER_CLASSES = {
    "symbols": _SYMBOLS + b"=_~^{}[]\\/",
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "exclamations": b"!?",
}
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))
# Phrases typical of legal notices and site boilerplate. Only matched in lines of up to 20 words.
_NOTICE_PATTERN = re.compile(
    rb"licensed under|license-identifier|copyright|\xc2\xa9|all rights reserved|cookies|privacy policy|terms of"
    rb" (?:use|service)|sign up|log in|subscribe|click here|read more|skip to|share (?:this|on)|enable javascript"
)
_MAX_NOTICE_LENGTH = 20
_METRICS_SCHEMA = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "content_share:double,boilerplate_lines:array<int>>"
)


def fit_line_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_TRAINING_DOCUMENTS
) -> LinearChainCRF:
    """Train the line classifier on up to ``max_examples`` documents that have a ``quality`` label in ``labels``.

    Lines inherit the document's label: all lines in a bad document are boilerplate, and lines in a good one are
    content, except for notices and duplicates of an earlier line. Null labels are ignored. If there are no labels,
    the model classifies every line as content.
    """

    def build_example(text: bytes, is_good: bool) -> list[tuple[list[str], bool]]:
        line_features = _line_features(
            [line for line in text.split(b"\n") if line.strip()]
        )
        return [
            (features, is_good and not {"notice", "repeat"} & {*features})
            for features in line_features
        ]

    sample = labelled_sample(documents, labels, "quality", max_examples)
    examples = sample.select(
        batched_udf(build_example, EXAMPLE_TYPE)(
            sanitize_text("text").cast("binary"), "label"
        )
    )
    return fit_crf(examples, max_examples)


def assess_quality(
    documents: DataFrame, model: LinearChainCRF, min_share: float = MIN_CONTENT_SHARE
) -> DataFrame:
    """Add quality metrics and filter flags for each full ``text``, replacing existing columns with the same names.

    Words are split on ASCII whitespace. ``n_words`` counts words, ``word_chars`` their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` words covered by a repeated 8-gram. ``base_failed`` flags documents with fewer than 20 words
    or more than 30% repeated words. ``boilerplate_lines`` holds zero-based line numbers, and ``content_share`` is
    the fraction of bytes in content lines. ``kept`` is true if ``base_failed`` is false and ``content_share`` is at
    least ``min_share``.

    A null or empty text has no words and a ``content_share`` of 0, and is not kept. Each row is evaluated
    independently, including duplicates.
    """
    metrics_udf = batched_udf(
        lambda text: _compute_metrics(text, model), _METRICS_SCHEMA
    )
    with_metrics = with_struct_fields(
        documents, metrics_udf(sanitize_text("text").cast("binary"))
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("content_share") >= min_share)}
    )


def _compute_metrics(text: bytes, model: LinearChainCRF) -> tuple:
    words = text.split()
    lines = {
        line_number: line
        for line_number, line in enumerate(text.split(b"\n"))
        if line.strip()
    }
    labels = model.decode(_line_features(list(lines.values())))
    boilerplate_lines = [
        line_number for line_number, is_content in zip(lines, labels) if not is_content
    ]
    content_bytes = sum(
        len(line) for line, is_content in zip(lines.values(), labels) if is_content
    )
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines.values())),
        _count_repeated(words),
        content_bytes / max(sum(map(len, lines.values())), 1),
        boilerplate_lines,
    )


def _count_repeated(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    num_repeated = 0
    covered_end = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            num_repeated += start + _REPEAT_WORDS - max(start, covered_end)
            covered_end = start + _REPEAT_WORDS
    return num_repeated


def _line_features(lines: list[bytes]) -> Iterator[list[str]]:
    """Yield coarsely binned features for each line. All features except ``notice`` are language-independent."""
    seen = set()
    for line in lines:
        words, size = line.split(), len(line)
        features = [
            f"words={min(len(words).bit_length(), 6)}",
            f"word_length={min(size // len(words) // 2, 6)}",
            f"distinct={4 * len(set(words)) // len(words)}",
            f"full_stop={words[-1].endswith(b'.')}",
        ]
        for name, chars in _CHARACTER_CLASSES.items():
            features.append(
                f"{name}={min((16 * (size - len(line.translate(None, chars))) // size).bit_length(), 3)}"
            )
        if line in seen:
            features.append("repeat")
        if len(words) <= _MAX_NOTICE_LENGTH and _NOTICE_PATTERN.search(line.lower()):
            features.append("notice")
        seen.add(line)
        yield features
