"""Hashes that stand in for random numbers, so that a retried task decides as its first attempt did."""

import math
from collections.abc import Sequence
from itertools import accumulate, count, takewhile

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.schema import SEED


def stable_hash(key: Column | str, seed: int = SEED) -> Column:
    """A uniform number below 2**32: the first 8 hex digits of the MD5 of ``<seed>:<key>``.

    It depends on the key alone, and any other tool can reproduce it.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def draw_limit(share: float) -> int:
    """The number below which ``share`` of all stable draws fall."""
    return math.ceil(share * 2**32)


def bootstrap_weight(key: str, bootstrap: int) -> Column:
    """How often a row is drawn into the bootstrap with this number: a Poisson count with mean 1."""
    chances = accumulate(math.exp(-1) / math.factorial(times) for times in count())
    limits = list(takewhile(lambda limit: limit < 2**32, map(draw_limit, chances)))
    steps = (
        f"WHEN hash({bootstrap}, `{key}`) < {limit - 2**31} THEN {times}"
        for times, limit in enumerate(limits)
    )
    return F.expr(f"CASE {' '.join(steps)} ELSE {len(limits)} END")


def key_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a composite key in which null is a value; ``xxhash64`` alone skips nulls."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))
