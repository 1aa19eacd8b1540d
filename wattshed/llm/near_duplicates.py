"""Exact and near-duplicate document detection.

Documents with identical shingle sets are deduplicated before any comparison. A MinHash LSH forest generates
candidate pairs from the rest, and every match is verified against the full texts. Verification runs in three
passes, each skipping pairs that are already connected, so a large group needs only a few comparisons per member:

1. Each document's neighbours with the longest common prefixes.
2. All remaining LSH candidates and, in oversized buckets, the most central member of the nearby groups.
3. In oversized buckets, an exact search for any matches missed because longer prefixes were required.
"""

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.llm.columns import (
    batched_udf,
    unique_column_name,
    text_bytes,
    with_struct_fields,
)
from wattshed.llm.components import connected_components, merge_components
from wattshed.llm.lsh_forest import LSHForest
from wattshed.llm.shingles import JaccardSimilarity
from wattshed.llm.shuffles import salted_join, materialize
from wattshed.operators.joins import prefilter_by_keys

_FIRST_PASS_CANDIDATES = 2


def near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Assign each row (integer ``doc_id``, ``text``) the minimum id in its connected component of similar texts.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (whether the two ids are equal), with one row
    per input row, including duplicates. Texts that are null or contain no words never match. Rows with a null id
    never match either; they get a null ``component_id`` and are kept. Different texts with the same id share their
    matches. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_bytes("text").alias("text")
    )
    sketches = materialize(
        with_struct_fields(texts, _compute_sketch("text", similarity, forest)).drop(
            "text"
        ),
        "sketches",
    )
    deduped = sketches.dropna().groupBy("fingerprint")
    deduped = materialize(
        deduped.agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")
        ),
        "sets",
    )
    components = _find_components(deduped, texts, similarity, forest)

    fingerprint_roots = _with_root(deduped, components, "doc_id", "root").select(
        "fingerprint", "root"
    )
    grouped = salted_join(
        sketches.drop("signature"), fingerprint_roots, "fingerprint", "doc_id", "left"
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return grouped.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_groups` group, plus all rows with a null id, preserving all columns.

    If several rows share a group's minimum id, the one whose text sorts last is kept.
    """
    duplicate_ids = (
        near_duplicate_groups(documents, similarity, forest)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    retained = documents.filter(F.col("doc_id").isNotNull()).join(
        materialize(duplicate_ids, "copies"), "doc_id", "left_anti"
    )
    rank_col = unique_column_name(documents, "_place")
    ranked = retained.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
    )
    return documents.filter(F.col("doc_id").isNull()).unionByName(
        ranked.filter(F.col(rank_col) == 1).drop(rank_col)
    )


def _compute_sketch(
    text_col: str, similarity: JaccardSimilarity, forest: LSHForest
) -> Column:
    def sketch_text(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        shingles = similarity.hashes(text)
        if not len(shingles):
            return 0, None, None
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            forest.signature(shingles),
        )

    return batched_udf(
        sketch_text, "struct<n_shingles:bigint,fingerprint:binary,signature:binary>"
    )(text_col)


def _find_components(
    signatures: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    forest: LSHForest,
) -> DataFrame:
    """Find the connected components of similar documents among those that have a signature."""
    lsh_pairs = (
        forest.neighbours(signatures)
        .groupBy("left", "right")
        .agg(F.sum("depth").alias("depth"))
    )
    lsh_pairs = materialize(lsh_pairs, "candidates")
    candidate_ids = lsh_pairs.select(
        F.explode(F.array("left", "right")).alias("doc_id")
    )
    candidate_ids = materialize(candidate_ids.distinct(), "candidate-ids")
    texts = prefilter_by_keys(texts, candidate_ids, ["doc_id"]).join(
        candidate_ids, "doc_id", "left_semi"
    )
    texts = materialize(texts.distinct(), "candidate-texts")
    candidates = lsh_pairs.filter(F.col("left") != F.col("right"))
    oversized_bucket_docs = lsh_pairs.filter(F.col("left") == F.col("right")).select(
        F.col("left").alias("doc_id")
    )

    def verify_and_merge(components: DataFrame, pairs: DataFrame) -> DataFrame:
        with_roots = _with_root(
            _with_root(pairs, components, "left", "left_root"),
            components,
            "right",
            "right_root",
        )
        unconnected = materialize(
            with_roots.filter(F.col("left_root") != F.col("right_root")),
            "open-candidates",
        )
        if unconnected.isEmpty():
            return components
        return merge_components(
            components,
            _verify_pairs(unconnected, texts, similarity).select(
                "left_root", "right_root"
            ),
        )

    depth_rank = F.row_number().over(
        Window.partitionBy("right").orderBy(F.desc("depth"), "left")
    )
    top_candidates = candidates.withColumn("place", depth_rank).filter(
        F.col("place") <= _FIRST_PASS_CANDIDATES
    )
    components = connected_components(
        _verify_pairs(top_candidates, texts, similarity).select("left", "right")
    )
    bucket_members = _with_root(
        texts.join(oversized_bucket_docs, "doc_id", "left_semi"),
        components,
        "doc_id",
        "root",
    )
    prefixes = materialize(_build_prefix_index(bucket_members, similarity), "prefixes")
    components = verify_and_merge(
        components,
        candidates.select("left", "right").union(
            _find_central_candidates(prefixes, similarity)
        ),
    )
    prefixes = materialize(
        _with_root(prefixes.drop("root"), components, "doc_id", "root"), "prefixes"
    )
    return verify_and_merge(
        components, _find_cross_component_pairs(prefixes, similarity)
    )


def _with_root(
    df: DataFrame, components: DataFrame, id_col: str, root_col: str
) -> DataFrame:
    return df.join(components.toDF(id_col, root_col), id_col, "left").withColumn(
        root_col, F.coalesce(root_col, id_col)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    text_pairs = pairs.join(texts.toDF("left", "left_text"), "left").join(
        texts.toDF("right", "right_text"), "right"
    )
    return text_pairs.filter(
        batched_udf(similarity.holds, "boolean")("left_text", "right_text")
    )


def _find_central_candidates(
    prefixes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair each document with the one that shares a prefix shingle with it and has the fewest unshared shingles."""
    centrality = F.struct(
        _similarity_margin(F.col("other_remaining"), F.col("other_size"), similarity),
        "other_doc_id",
    )
    central = (
        _as_smaller_candidate(prefixes, similarity)
        .groupBy("shingle")
        .agg(F.max(centrality).alias("central"))
    )
    return (
        salted_join(prefixes, central, "shingle", "doc_id")
        .groupBy("doc_id")
        .agg(F.max("central")["other_doc_id"])
    )


def _find_cross_component_pairs(
    prefixes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find all potentially similar pairs across components using prefix and positional filtering.

    Shingles are ordered by ascending frequency. Starting at the first shingle two similar sets share, each set
    must have at least the required overlap remaining (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). Documents are first joined to per-component aggregates, so pairs within the same
    component are never generated.
    """
    smaller_candidates = _as_smaller_candidate(prefixes, similarity)
    min_sizes = smaller_candidates.groupBy("shingle", "other_root").agg(
        F.min("other_size").alias("least_size")
    )
    return (
        salted_join(prefixes, min_sizes, "shingle", "doc_id")
        .filter(
            (F.col("root") != F.col("other_root"))
            & (F.col("least_size") <= F.col("size"))
        )
        .filter(
            _similarity_margin(
                F.col("remaining"), F.col("size") + F.col("least_size"), similarity
            )
            >= 0
        )
        .join(smaller_candidates, ["shingle", "other_root"])
        .filter(F.col("other_size") <= F.col("size"))
        .filter(
            _similarity_margin(
                F.least("remaining", "other_remaining"),
                F.col("size") + F.col("other_size"),
                similarity,
            )
            >= 0
        )
        .select(F.col("doc_id").alias("left"), F.col("other_doc_id").alias("right"))
        .distinct()
    )


def _as_smaller_candidate(
    prefixes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    short_prefixes = prefixes.filter(
        _similarity_margin(F.col("remaining"), 2 * F.col("size"), similarity) >= 0
    )
    return short_prefixes.withColumnsRenamed(
        {name: f"other_{name}" for name in ("doc_id", "root", "size", "remaining")}
    )


def _similarity_margin(
    overlap: Column, total_size: Column, similarity: JaccardSimilarity
) -> Column:
    """Return a margin that is non-negative when two sets with this overlap and summed size meet the threshold."""
    return (100 + similarity.percent) * overlap - similarity.percent * total_size


def _build_prefix_index(
    documents: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Index each document's rarest shingles that also occur in another component.

    ``remaining`` counts the document's cross-component shingles from this one onward, by ascending frequency.
    """
    hash_shingles = batched_udf(
        lambda text: similarity.hashes(text).view("i8"), "array<bigint>"
    )
    shingle_sets = materialize(
        documents.select("doc_id", "root", hash_shingles("text").alias("shingles")),
        "crowded-sets",
    )
    exploded = shingle_sets.withColumns(
        {"size": F.size("shingles").cast("long"), "set_hash": F.hash("shingles")}
    ).select(
        "doc_id", "set_hash", "root", "size", F.explode("shingles").alias("shingle")
    )
    cross_component_shingles = (
        exploded.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("root") < F.max("root")).alias("bridges"),
        )
        .filter("bridges")
    )
    by_frequency = Window.partitionBy("doc_id", "set_hash").orderBy(
        F.desc("frequency"), "shingle"
    )
    return (
        salted_join(exploded, cross_component_shingles, "shingle", "doc_id")
        .select(
            "shingle",
            "doc_id",
            "root",
            "size",
            F.row_number().over(by_frequency).cast("long").alias("remaining"),
        )
        .filter(100 * F.col("remaining") >= similarity.percent * F.col("size"))
    )
