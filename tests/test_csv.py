"""Tests for source CSV parsing and CSV extracts."""

import csv
import io
import random
from datetime import datetime
from itertools import chain
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal
from wattshed.errors import MissingInputError
from wattshed.jobs.publish import load_source
from wattshed.runtime import create_small_dataframe
from wattshed.schema import SOURCE_SCHEMA
from wattshed.sources.extracts import Extracts
from wattshed.sources.source_csv import SourceCsv, read_inferred_csv, read_source
from wattshed.sources.tables import Table

HEADER = ",".join(SOURCE_SCHEMA.names)


def random_texts(count: int, alphabet: str) -> list[str]:
    """Generate short random strings from ``alphabet`` to exercise CSV special characters."""
    rng = random.Random(count)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(count)]


@pytest.mark.parametrize(
    "quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL], ids=["minimal", "all"]
)
def test_parses_fields_written_by_python_csv_module(spark, quoting):
    texts = iter(random_texts(40_000, '"",, \t\\#\'a\u00e9\0\uffff'))
    records = [
        ["id", *(next(texts) for _ in range(index % 5))] for index in range(10_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines = create_small_dataframe(
        spark, zip(buffer.getvalue().split("\n")), "line_text string"
    )
    source = SourceCsv(
        lines, StructType.fromDDL("a string, b string, c string, d string")
    )

    expected = [
        tuple(field or None for field in [*fields, "", "", ""][:4])
        for fields in records
        if len(fields) <= 4
    ]
    assert_rows_equal(source.records(), expected)
    assert source.rejected().count() == len(records) - len(expected)


def test_malformed_quoting_does_not_corrupt_adjacent_lines(spark):
    texts = [text for text in random_texts(3000, '"", a\0\uffff') if text]
    valid_lines = ['"{}",sound'.format(text.replace('"', '""')) for text in texts]
    lines = create_small_dataframe(
        spark, zip(chain(*zip(texts, valid_lines))), "line_text string"
    )
    records = SourceCsv(lines, StructType.fromDDL("a string, b string")).records()
    assert_rows_equal(
        records.filter("b = 'sound'"), [(text, "sound") for text in texts]
    )


def test_reads_files_with_crlf_line_endings_and_bom(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"\ufeff{HEADER}\r\nAland,2000.0,AL\r\n".encode())
    (tmp_path / "b.csv").write_text(f"{HEADER}\nBland,2001")
    records = read_source(spark, str(tmp_path / "*.csv")).records()
    assert records.schema == SOURCE_SCHEMA
    assert_rows_equal(
        records.select("country", "year", "area_code"),
        [("Aland", 2000, "AL"), ("Bland", 2001, None)],
    )


def test_lines_with_extra_fields_are_quarantined_with_raw_text(spark, tmp_path):
    invalid_lines = ["Aland" + "," * 16, "Bland" + ",1" * 30_000]
    (tmp_path / "source.csv").write_text(
        "\n".join([HEADER, "Cland" + "," * 15, *invalid_lines])
    )
    rejects = Table(spark, str(tmp_path / "rejects"))
    assert_rows_equal(
        load_source(spark, str(tmp_path / "source.csv"), rejects).select("country"),
        [("Cland",)],
    )
    assert_rows_equal(rejects.read(), list(zip(invalid_lines)))


@pytest.mark.parametrize("read", [read_source, read_inferred_csv])
def test_missing_source_error_includes_file_name(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="absent.csv"):
        read(spark, str(tmp_path / "absent.csv"))


def test_infers_schema_of_well_formed_csv(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(
        'year,oil_share,country\n2000,0.5,"A, ""B"""\n2001,,C\n'
    )
    records = read_inferred_csv(spark, str(tmp_path))
    assert records.dtypes == [
        ("year", "int"),
        ("oil_share", "double"),
        ("country", "string"),
    ]
    assert_rows_equal(records, [(2000, 0.5, 'A, "B"'), (2001, None, "C")])


def test_gold_extract_round_trips_strings_numbers_and_timestamps(spark, tmp_path):
    rng = random.Random(2)
    texts = random_texts(5000, '"",\n\r \t\\#a\u2028\ufeff\0')
    rows = [
        (
            index,
            text,
            rng.random() * 10.0 ** rng.randint(-300, 300),
            datetime(2024, 3, 10, 2, 30, 0, index),
        )
        for index, text in enumerate(texts)
    ]
    gold = create_small_dataframe(
        spark,
        rows,
        "reading_id bigint, country string, gdp double, ingestion_time timestamp_ntz",
    )
    extracts = Extracts(spark, str(tmp_path))
    extracts.write_gold(gold)
    assert extracts.read_gold().dtypes == gold.dtypes
    assert_rows_equal(
        extracts.read_gold(),
        [(index, text or None, *rest) for index, text, *rest in rows],
        tolerance=0,
    )


def test_timestamps_are_exported_in_utc(spark, tmp_path):
    extracts = Extracts(spark, str(tmp_path))
    extracts.write_gold(
        spark.range(1).select(F.timestamp_seconds(F.lit(3600)).alias("ingestion_time"))
    )
    assert_rows_equal(extracts.read_gold(), [(datetime(1970, 1, 1, 1),)])


def test_scores_extract_writes_header_and_empty_fields_for_nulls(spark, tmp_path):
    runs = create_small_dataframe(
        spark,
        [("Tree", 2.5, None, -0.5)],
        "model_name string, rmse double, mae double, r2 double",
    )
    extracts = Extracts(spark, str(tmp_path))
    extracts.write_scores(runs)
    contents = [
        part.read_text() for part in Path(extracts.path("scores")).glob("*.csv")
    ]
    assert contents == ["Model,RMSE,MAE,R2\nTree,2.5,,-0.5\n"]
    assert_rows_equal(extracts.read_scores(), [("Tree", 2.5, None, -0.5)])


def test_reads_gold_extract_from_single_external_file(spark, tmp_path):
    content = (
        "country,ingestion_time\n0,2024-07-01 08:15:02\nAland,2024-07-01 08:15:02.120\n"
    )
    (tmp_path / "gold_dashboard.csv").write_text(content)
    assert_rows_equal(
        Extracts(spark, str(tmp_path)).read_gold(),
        [
            ("0", datetime(2024, 7, 1, 8, 15, 2)),
            ("Aland", datetime(2024, 7, 1, 8, 15, 2, 120_000)),
        ],
    )
