"""Benchmark decontamination for training documents, using only built-in Spark functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The benchmark's distinct
word n-grams are broadcast, keyed by hash. Documents are scanned once, and only matches that have been verified
word by word are shuffled.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.llm.columns import unique_column_name, sanitize_text
from wattshed.llm.shuffles import broadcast_if_small, materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 128 * 2**20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_BLOCK_WORDS = 128
# Estimated broadcast table overhead on top of the string data: per array element (word or item id), and per row.
_ELEMENT_BYTES, _ROW_BYTES = 16, 96


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find the n-gram overlap of each document (``doc_id``, ``text``) with benchmark items (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item; a shorter item with at least one word is a single n-gram.
    If the n-grams exceed ``broadcast_bytes``, a shuffle join replaces the broadcast join, with the same result.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``spans`` (maximal runs of matched words, zero-based
    and end-exclusive) and ``item_ids`` (as sorted strings). Rows are deduplicated by id and text, and a null id is
    treated like any other. A null or empty text has no words. An item with a null id still matches but is omitted
    from ``item_ids``. Other columns are ignored.
    """
    ngrams = materialize(_benchmark_windows(benchmark, window), "benchmark-windows")
    elements = F.concat("gram", "items")
    row_bytes = (
        F.octet_length(F.concat_ws("", elements))
        + _ELEMENT_BYTES * F.size(elements)
        + _ROW_BYTES
    )
    total_bytes, lengths = ngrams.agg(
        F.sum(row_bytes), F.collect_set(F.size("gram"))
    ).first()
    if (total_bytes or 0) <= broadcast_bytes:
        ngrams = F.broadcast(ngrams)

    windows = _document_windows(documents, sorted(lengths) or [window])
    # Comparing the words with two inequalities keeps them out of the join key, so it only runs when hashes match.
    join_condition = (F.xxhash64("words") == F.col("gram_hash")) & F.col(
        "words"
    ).between(F.col("gram"), F.col("gram"))
    is_hit = F.col("gram").isNotNull()
    span = F.struct("start", (F.col("start") + F.size("gram")).alias("end"))
    hit_positions = F.transform(
        F.collect_set(F.when(is_hit, span)),
        lambda s: F.sequence(s["start"], s["end"] - 1),
    )
    contamination = (
        windows.join(ngrams, join_condition, "left")
        .filter(is_hit | (F.col("start") == 0))
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "item_ids"
            ),
        )
    )
    n_hit = F.size("hit_words").cast("long")
    spans = _positions_to_spans(F.col("hit_words"))
    return contamination.select(
        "doc_id",
        "text_hash",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` matches, with all columns unchanged."""
    hits, is_same_document = _find_contaminated_spans(documents, benchmark, window)
    return documents.join(
        broadcast_if_small(hits.select(hits.columns[:2])), is_same_document, "left_anti"
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``. Clean and null texts are unchanged."""
    hits, is_same_document = _find_contaminated_spans(documents, benchmark, window)
    joined = documents.join(hits, is_same_document, "left")
    spans_col = hits.columns[2]
    # The first token is whatever precedes the first word; prepending a space guarantees that it exists.
    tokens = F.split(
        F.concat(F.lit(" "), sanitize_text("text")),
        f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])",
    )

    def remove_spans(parts: Column) -> Column:
        starts = F.concat(F.array(F.lit(-1)), F.col(spans_col)["end"])
        ends = F.concat(F.col(spans_col)["start"], F.array(F.size(parts)))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(F.slice(parts, start + 2, end - start), ""),
        )
        return F.substr(F.array_join(segments, ""), F.lit(2))

    cleaned = F.transform(F.array(tokens), remove_spans)[0]
    return joined.withColumn(
        "text", F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(cleaned)
    ).drop(*hits.columns)


def _words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), _words(sanitize_text("text")).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(starts, lambda start: F.slice("words", start, window))
    return (
        items.select("item_id", F.explode(ngrams).alias("gram"))
        .filter(F.size("gram") > 0)
        .groupBy("gram")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
        .withColumn("gram_hash", F.xxhash64("gram"))
    )


def _document_windows(documents: DataFrame, lengths: list[int]) -> DataFrame:
    """Return sliding word windows for each length. A document with no words yields an empty window.

    Documents are first split into overlapping blocks, so that exploded rows don't each carry a full long text.
    """
    text = sanitize_text("text")
    tokenized = documents.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), _words(text).alias("words")
    )
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(_BLOCK_WORDS)
    )
    blocks = F.transform(
        block_starts,
        lambda start: F.slice("words", start, _BLOCK_WORDS + max(lengths) - 1),
    )
    last_offset = F.greatest(
        F.least(F.size("block"), F.lit(_BLOCK_WORDS)) - 1, F.lit(0)
    )
    return (
        tokenized.withColumn("n_words", F.size("words").cast("long"))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            F.posexplode_outer(blocks).alias("block_no", "block"),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
        .withColumn("length", F.explode(F.lit(lengths)))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            (F.col("block_no") * _BLOCK_WORDS + F.col("offset")).alias("start"),
            F.slice("block", F.col("offset") + 1, F.col("length")).alias("words"),
        )
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous spans (``start``, ``end``) in linear time."""
    run_starts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )


def _find_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, Column]:
    """Return contaminated documents' ids, text hashes and spans under unique column names, and the join condition."""
    id_col, hash_col, spans_col = (
        unique_column_name(documents, name) for name in ("_id", "_text_hash", "_spans")
    )
    matches = find_contamination(documents, benchmark, window).filter(
        F.col("n_hit") > 0
    )
    hits = materialize(
        matches.select("doc_id", "text_hash", "spans").toDF(
            id_col, hash_col, spans_col
        ),
        "contaminated",
    )
    return hits, F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        F.xxhash64(sanitize_text("text")) == F.col(hash_col)
    )
