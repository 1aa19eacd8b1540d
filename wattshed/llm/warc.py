"""WARC file writing and parallel record hashing.

Tasks stream the bytes through PyArrow's file systems (local, HDFS, S3, GCS and Azure), because Spark's
binary file reader would load an entire archive into memory.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattshed.llm.columns import limit_arrow_batch_size, text_bytes, sanitize_text
from wattshed.sources.files import qualify_path

SPLIT_BYTES = 32 * 2**20

_BLOCK_BYTES, _HEADER_BYTES = 2**20, 2**14
_GZIP_WBITS = 31
_VERSION = b"WARC/1."
_RECORD_END = b"\r\n\r\n"
_RECORD_START_PATTERNS = {
    True: re.compile(rb"\x1f\x8b\x08"),
    False: re.compile(rb"WARC/1\.[01]\r\n"),
}
_HEADER_FIELD_PATTERN = re.compile(
    rb"\n(warc-record-id|warc-target-uri|warc-block-digest|content-length): *([^\r]*)",
    re.IGNORECASE,
)
_RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "is_sound": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def write_warc(pages: DataFrame, folder: str, date: str) -> None:
    """Write each page (``url``, ``html``) as a WARC resource record dated ``date``, one gzip member per record.

    Each file holds one batch of pages and is named by its content hash, so task retries are idempotent. Null
    HTML is written as an empty payload, and a null URL as ``about:blank``.
    """
    folder = qualify_path(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(folder)
        file_system.create_dir(root)
        for batch in batches:
            records = map(
                partial(_build_resource_record, date),
                *(column.to_pylist() for column in batch.columns),
            )
            archive = b"".join(
                zlib.compress(record, 1, _GZIP_WBITS) for record in records
            )
            staging_path = f"{root}/_staged-{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                staging_path, compression=None
            ) as stream:
                stream.write(archive)
            file_system.move(
                staging_path, f"{root}/{hashlib.md5(archive).hexdigest()}.warc.gz"
            )
        yield from ()

    limit_arrow_batch_size(pages.sparkSession)
    df = pages.select(
        F.monotonically_increasing_id(), sanitize_text("url"), text_bytes("html")
    )
    df.mapInArrow(write_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def hash_records(
    spark: SparkSession, replicas: Mapping[str, str], split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return one row per record in the ``.warc`` and ``.warc.gz`` files under each replica's folder.

    A record extends to the start of the next one, so the rows cover every byte of a file even if it is corrupt.
    Files are divided into splits of ``split_bytes``, and a record belongs to the split it starts in. The columns
    are ``replica``, ``file`` (relative to the folder), ``offset``, ``length``, ``digest`` (SHA-256 of the stored
    bytes), ``is_sound`` (whether the record passes its gzip checksum, or its length and block digest checks), and
    ``record_id`` and ``target_uri`` (null if unreadable). Empty files produce no rows.
    """

    def list_files(name: str, folder: str) -> DataFrame:
        folder = qualify_path(spark, folder)
        listing = spark.read.load(
            folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.{warc,warc.gz}",
        )
        return listing.select(
            F.lit(name).alias("replica"),
            F.lit(folder).alias("folder"),
            "path",
            "length",
        )

    def hash_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_system, path = resolve_arrow_path(split["path"])
            file_key = split["replica"], path.removeprefix(
                resolve_arrow_path(split["folder"])[1]
            ).lstrip("/")
            with file_system.open_input_file(path) as archive:
                offsets = _find_record_offsets(
                    archive,
                    path.endswith(".gz"),
                    split["start"],
                    split["start"] + split_bytes,
                )
                rows = [
                    (*file_key, *_hash_record(archive, path.endswith(".gz"), *span))
                    for span in pairwise(offsets)
                ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_RECORD_SCHEMA))
            )

    files = reduce(
        DataFrame.union, (list_files(name, folder) for name, folder in replicas.items())
    ).where("length > 0")
    num_tasks = max(
        (files.agg(F.sum("length")).first()[0] or 0) // split_bytes,
        spark.sparkContext.defaultParallelism,
    )
    splits = files.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    return splits.repartition(num_tasks).mapInArrow(
        hash_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-qualified path to a PyArrow file system and path."""
    if local_match := re.fullmatch(r"file:/*(/.*)", path):
        return pyarrow.fs.LocalFileSystem(), local_match[1]
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _build_resource_record(date: str, number: int, url: str, payload: bytes) -> bytes:
    target_uri, digest = (
        quote(url or "about:blank", "%/:?#[]@!$&'()*+,;="),
        hashlib.sha1(payload).hexdigest(),
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {date} {number} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _RECORD_END + payload + _RECORD_END


def _find_record_offsets(
    archive: pa.NativeFile, is_gzip: bool, split_start: int, split_end: int
) -> Iterator[int]:
    """Yield the record start offsets in ``[split_start, split_end)``, then the end offset of the last record."""
    if not split_start:
        yield 0
    for block_offset in range(max(split_start, 1), archive.size(), _BLOCK_BYTES):
        block = archive.read_at(_BLOCK_BYTES + _HEADER_BYTES, block_offset)
        for start in map(
            re.Match.start, _RECORD_START_PATTERNS[is_gzip].finditer(block)
        ):
            if start < _BLOCK_BYTES and (
                not is_gzip or _is_record_start(memoryview(block)[start : start + 1024])
            ):
                yield block_offset + start
                if block_offset + start >= split_end:
                    return
    yield archive.size()


def _is_record_start(member: memoryview) -> bool:
    try:
        return (
            zlib.decompressobj(_GZIP_WBITS).decompress(member, len(_VERSION))
            == _VERSION
        )
    except zlib.error:
        return False


def _hash_record(archive: pa.NativeFile, is_gzip: bool, start: int, end: int) -> tuple:
    def read_blocks(offset: int = start, stop: int = end) -> Iterator[bytes]:
        return (
            archive.read_at(min(_BLOCK_BYTES, stop - pos), pos)
            for pos in range(offset, stop, _BLOCK_BYTES)
        )

    head, is_valid = (
        _check_gzip_member(read_blocks())
        if is_gzip
        else (next(read_blocks(start, min(end, start + _HEADER_BYTES))), False)
    )
    header = head.partition(_RECORD_END)[0]
    fields = {
        name.lower(): value.decode(errors="replace")
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }
    if not is_gzip:
        body_start = start + len(header) + len(_RECORD_END)
        body_end = end - len(_RECORD_END)
        is_complete = (
            fields.get(b"content-length") == str(body_end - body_start)
            and next(read_blocks(body_end)) == _RECORD_END
        )
        is_valid = is_complete and _matches_digest(
            read_blocks(body_start, body_end), fields.get(b"warc-block-digest", "")
        )
    id_fields = fields.get(b"warc-record-id"), fields.get(b"warc-target-uri")
    return (
        start,
        end - start,
        _compute_digest("sha256", read_blocks()),
        is_valid and head.startswith(_VERSION),
        *id_fields,
    )


def _check_gzip_member(blocks: Iterator[bytes]) -> tuple[bytes, bool]:
    """Return a gzip member's first decompressed bytes and whether it passes its checksum with no trailing data."""
    decoder = zlib.decompressobj(_GZIP_WBITS)
    head = b""
    try:
        for block in blocks:
            while block and not decoder.unused_data:
                # Decompress the header in small chunks so it stays readable if later bytes are corrupt.
                in_header = _RECORD_END not in head and len(head) < _HEADER_BYTES
                chunk, block = (
                    decoder.decompress(block, 512 if in_header else _BLOCK_BYTES),
                    decoder.unconsumed_tail,
                )
                head += chunk * in_header
    except zlib.error:
        return head, False
    return head, decoder.eof and not decoder.unused_data


def _matches_digest(blocks: Iterator[bytes], expected_digest: str) -> bool:
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = _compute_digest(algorithm, blocks)
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _compute_digest(algorithm: str, blocks: Iterator[bytes]) -> bytes:
    hasher = hashlib.new(algorithm)
    for block in blocks:
        hasher.update(block)
    return hasher.digest()
