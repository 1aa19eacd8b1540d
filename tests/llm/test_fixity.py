"""Tests for WARC writing and replica fixity audits, using synthetic, deliberately corrupted records."""

import gzip
import hashlib
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from wattshed.llm.fixity import MerkleTrees, audit_replicas
from wattshed.llm.warc import hash_records, write_warc
from wattshed.runtime import create_small_dataframe


def record(record_id, payload=None):
    payload = payload or random.Random(record_id).randbytes(600)
    header = f"WARC/1.0\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Block-Digest: sha1:{hashlib.sha1(payload).hexdigest()}"
    return (
        f"{header}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


@pytest.fixture
def replicas(tmp_path):
    """Return a factory that writes {replica: {file: bytes}} to disk and returns each replica's directory."""

    def write_replicas(**contents):
        for replica, archives in contents.items():
            (tmp_path / f"the {replica}" / "sub").mkdir(parents=True)
            for name, data in archives.items():
                (tmp_path / f"the {replica}" / name).write_bytes(data)
        return {replica: str(tmp_path / f"the {replica}") for replica in contents}

    return write_replicas


def collect_audit_findings(spark, replica_dirs):
    rows = audit_replicas(spark, replica_dirs, range_bytes=2000, fan_out=4).collect()
    return {
        (row.replica, row.file, row.status, row.offset, row.record_id) for row in rows
    }


def test_written_records_decompress_and_cover_entire_archive(spark, tmp_path):
    long_page = random.Random(1).randbytes(1_500_000).hex()
    pages = [
        (None, None),
        ("http://a.invalid/é\r\nX: y", ""),
        *[("u", "WARC/1.1\r\n")] * 2,
        ("v", long_page),
    ]
    pages_df = (
        create_small_dataframe(spark, pages, "url string, html string")
        .withColumn("offset", F.lit("taken"))
        .coalesce(1)
    )
    for _ in range(2):
        write_warc(pages_df, str(tmp_path), "2024-01-01T00:00:00Z")
    (archive,) = tmp_path.iterdir()
    data = archive.read_bytes()
    records = (
        hash_records(spark, {"only": str(tmp_path)}, split_bytes=300_000)
        .orderBy("offset")
        .collect()
    )
    members = [data[row.offset : row.offset + row.length] for row in records]
    assert b"".join(members) == data
    assert [row.digest for row in records] == [
        hashlib.sha256(member).digest() for member in members
    ]
    assert [
        gzip.decompress(m).partition(b"\r\n\r\n")[2][:-4].decode() for m in members
    ] == [html or "" for _, html in pages]
    assert [row.target_uri for row in records[:2]] == [
        "about:blank",
        "http://a.invalid/%C3%A9%0D%0AX:%20y",
    ]
    assert (
        all(row.is_sound for row in records)
        and len({row.record_id for row in records}) == 5
    )


@pytest.mark.parametrize(
    ("name", "pack"), [("a.warc", bytes), ("sub/a.warc.gz", gzip.compress)]
)
def test_two_replica_audit_flags_replica_failing_integrity_check(
    spark, replicas, name, pack
):
    records = [pack(record(record_id)) for record_id in range(40)]
    archive = b"".join(records)
    offsets = [0, *accumulate(map(len, records))]
    replica_dirs = replicas(
        one={
            name: flip_bit(archive, offsets[8] - 20),
            "same.warc": record(1),
            "lost.warc": record(2),
        },
        two={
            name: flip_bit(archive, offsets[31] - 20)[: offsets[39] - 20],
            "same.warc": record(1),
            "lost.warc": b"",
        },
    )
    assert collect_audit_findings(spark, replica_dirs) == {
        ("one", name, "corrupt", offsets[7], "<7>"),
        ("two", name, "corrupt", offsets[30], "<30>"),
        ("two", name, "corrupt", offsets[38], "<38>"),
        ("two", name, "missing", offsets[39], "<39>"),
        ("one", "same.warc", "intact", None, None),
        ("two", "same.warc", "intact", None, None),
        ("one", "lost.warc", "intact", None, None),
        ("two", "lost.warc", "missing", 0, "<2>"),
    }


def test_conflicting_valid_records_are_resolved_by_majority_or_disputed(
    spark, replicas
):
    version_1, version_2, version_3 = (
        record(1, payload) for payload in (b"one", b"two", b"333")
    )
    replica_dirs = replicas(
        a={"x.warc": version_1, "y.warc": version_1},
        b={"x.warc": version_1, "y.warc": version_2},
        c={"x.warc": version_2, "y.warc": version_3},
    )
    assert {finding[:3] for finding in collect_audit_findings(spark, replica_dirs)} == {
        *(
            ("a", "x.warc", "intact"),
            ("b", "x.warc", "intact"),
            ("c", "x.warc", "corrupt"),
        ),
        *((replica, "y.warc", "disputed") for replica in "abc"),
    }


def test_merkle_traversal_finds_exactly_the_corrupted_ranges(spark, replicas):
    archive = b"".join(record(record_id) for record_id in range(100, 300))
    record_size = len(record(100))
    replica_dirs = replicas(
        a={"x.warc": archive},
        b={
            "x.warc": flip_bit(
                flip_bit(archive, 11 * record_size - 9), 150 * record_size - 9
            )
        },
    )
    trees = MerkleTrees.build(
        hash_records(spark, replica_dirs, split_bytes=7 * record_size),
        range_bytes=2 * record_size,
        fan_out=5,
    )
    assert [level.count() for level in trees.levels] == [200, 40, 8, 2]
    assert sorted(row.node for row in trees.differing_ranges(2).collect()) == [5, 74]


def test_handles_empty_replicas(spark, replicas):
    replica_dirs = replicas(a={}, b={})
    write_warc(
        create_small_dataframe(spark, [], "url string, html string"),
        replica_dirs["a"],
        "2024-01-01T00:00:00Z",
    )
    assert collect_audit_findings(spark, replica_dirs) == set()
