"""Tests that naive timestamps are interpreted as UTC regardless of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from wattshed.functions.clock import epoch_micros, from_epoch_micros
from wattshed.runtime import create_small_dataframe


def test_timestamps_in_dst_gaps_and_overlaps_round_trip(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime(1900, 1, 1, 0, 0, 0, 7),
    ]
    micros = epoch_micros(F.col("time"))
    assert_rows_equal(
        create_small_dataframe(spark, zip(timestamps), "time timestamp_ntz").select(
            micros, from_epoch_micros(micros)
        ),
        [
            ((timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1), timestamp)
            for timestamp in timestamps
        ],
    )
