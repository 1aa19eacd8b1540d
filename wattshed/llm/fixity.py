"""Fixity checks across replicas of a WARC collection, using Merkle trees.

One tree is built per file and replica. A leaf (level 0) hashes, in order, the records that start in one offset
range, and an internal node hashes a fixed number of adjacent children. Nodes are keyed by offset range, so the
trees align across replicas. Files with matching roots need no further comparison. For the rest, the audit
descends only into mismatched subtrees, down to the records.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.llm.shuffles import materialize
from wattshed.llm.warc import hash_records
from wattshed.operators.joins import prefilter_by_keys

RANGE_BYTES = 2**16
FAN_OUT = 16


@dataclass(frozen=True)
class MerkleTrees:
    """Materialized records and tree levels (``replica``, ``file``, ``node``, ``digest``), from leaves to roots."""

    records: DataFrame
    levels: list[DataFrame]
    fan_out: int

    @classmethod
    def build(
        cls, records: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT
    ) -> "MerkleTrees":
        """Build the trees from the output of ``hash_records``. The largest file sets the height of every tree."""
        if fan_out < 2:
            raise ValueError("A node needs room for two children.")
        records = materialize(
            records.withColumn("node", _integer_divide("offset", range_bytes)),
            "warc-records",
        )
        levels = [_hash_children(records, F.col("node"), "offset", 0)]
        max_node = levels[0].agg(F.max("node")).first()[0]
        while max_node:
            levels.append(
                _hash_children(
                    levels[-1], _integer_divide("node", fan_out), "node", len(levels)
                )
            )
            max_node //= fan_out
        return cls(records, levels, fan_out)

    def differing_ranges(self, n_replicas: int) -> DataFrame:
        """Traverse the trees top-down and return ``file`` and ``node`` for ranges that differ across replicas."""
        mismatches = None
        for level in reversed(self.levels):
            if mismatches is not None:
                level = _filter_by_nodes(
                    level.withColumn("parent", _integer_divide("node", self.fan_out)),
                    mismatches,
                    "parent",
                )
            is_consistent = (F.count("*") == n_replicas) & (
                F.min("digest") == F.max("digest")
            )
            comparison = level.groupBy("file", "node").agg(
                is_consistent.alias("agrees")
            )
            mismatches = materialize(
                comparison.filter(~F.col("agrees")).drop("agrees"), "differing-nodes"
            )
        return mismatches


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = RANGE_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compare the WARC files under each replica's directory and report every record that differs.

    The canonical version of a record is chosen first by its own integrity checks, then by the most replica votes.
    Returns ``replica``, ``file``, ``root`` (the file's Merkle root in hex), ``status``, ``offset``, ``length``,
    ``record_id`` and ``target_uri``. A file copy with no findings has a single ``intact`` row. Otherwise it has
    one row per affected record:

    - ``corrupt``: differs from the canonical version, or is invalid data that other replicas lack;
    - ``missing``: not found at its offset, e.g. after truncation, a shift or damage to the start of the record;
    - ``disputed``: one of several versions tied for canonical.

    An absent or empty file has a null root and all its records are missing. Empty directories produce no rows.
    Corruption shared by all replicas is not reported; check ``is_sound`` from ``hash_records`` for that.
    """
    trees = MerkleTrees.build(hash_records(spark, replicas), range_bytes, fan_out)
    candidates = _filter_by_nodes(
        trees.records, trees.differing_ranges(len(replicas)), "node"
    )
    roots = trees.levels[-1].select(
        "replica", "file", F.lower(F.hex("digest")).alias("root")
    )
    expected_copies = (
        roots.select("file")
        .distinct()
        .withColumn("replica", F.explode(F.lit(list(replicas))))
    )
    return (
        expected_copies.join(roots, ["replica", "file"], "left")
        .join(
            _find_replica_mismatches(candidates, list(replicas)),
            ["replica", "file"],
            "left",
        )
        .fillna({"status": "intact"})
    )


def _integer_divide(col_name: str, divisor: int) -> Column:
    return F.expr(f"`{col_name}` div {divisor}")


def _hash_children(
    children: DataFrame, parent: Column, position_col: str, level: int
) -> DataFrame:
    child_digests = F.sort_array(
        F.collect_list(F.concat(F.lpad(F.hex(position_col), 16, "0"), F.hex("digest")))
    )
    digest = F.unhex(F.sha2(F.concat_ws(" ", F.lit(level), child_digests), 256))
    return materialize(
        children.groupBy("replica", "file", parent.alias("node")).agg(
            digest.alias("digest")
        ),
        "merkle-level",
    )


def _filter_by_nodes(df: DataFrame, nodes: DataFrame, node_col: str) -> DataFrame:
    node_keys = nodes.toDF("file", node_col)
    return prefilter_by_keys(df, node_keys, node_keys.columns).join(
        node_keys, node_keys.columns, "left_semi"
    )


def _find_replica_mismatches(records: DataFrame, replicas: list[str]) -> DataFrame:
    """Return a row for each replica that does not have the canonical version of a record."""
    votes = F.count("*").over(Window.partitionBy("file", "offset", "digest"))
    scored = records.withColumn(
        "claim", F.col("is_sound").cast("long") * len(replicas) + votes
    )
    version = F.struct(
        "claim", "digest", "is_sound", "length", "record_id", "target_uri"
    )
    versions = scored.groupBy("file", "offset").agg(
        F.map_from_entries(F.collect_list(F.struct("replica", version))).alias("held"),
        F.max(version).alias("best"),
    )
    actual = F.try_element_at("held", "replica")
    best = F.col("best")
    is_tied = F.exists(
        F.map_values("held"),
        lambda v: (v.claim == best.claim) & (v.digest != best.digest),
    )
    is_spurious = ~best.is_sound & (2 * F.size("held") <= len(replicas))
    status = (
        F.when(is_spurious, F.when(actual.isNotNull(), "corrupt"))
        .when(actual.isNull(), "missing")
        .when(actual.claim < best.claim, "corrupt")
        .when(is_tied, F.when(actual.is_sound, "disputed").otherwise("corrupt"))
    )
    findings = versions.withColumn("replica", F.explode(F.lit(replicas))).withColumn(
        "status", status
    )
    length = F.coalesce(actual["length"], best["length"]).alias("length")
    return findings.filter(F.col("status").isNotNull()).select(
        "replica",
        "file",
        "status",
        "offset",
        length,
        "best.record_id",
        "best.target_uri",
    )
