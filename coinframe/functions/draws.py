"""Reproducible random draws as pure functions of (seed, group, record id).

``rand(seed)`` depends on how rows fall into partitions. Here draws come
from Spark's ``xxhash64`` of ``(seed, group, record_id)`` (the standard
64-bit xxHash, chained over the three values: a 4-byte integer seed, the
group's UTF-8 bytes, the 8-byte record id). Its low and high 32-bit words,
each divided by 2**32, are two independent uniform values in [0, 1). Any
partitioning gives the same values, and the hash runs inside Spark's
generated code at a few nanoseconds per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0
_LOW_32_BITS = 0xFFFFFFFF
WORDS_PER_HASH = 2


def hash64(seed: int, group: str, record_id: Column) -> Column:
    """64-bit hash of one record's draw group."""
    return F.xxhash64(F.lit(seed), F.lit(group), record_id.cast("bigint"))


def word(hashed: Column, k: int) -> Column:
    """Uniform double in [0, 1) from 32-bit word ``k`` (0 low, 1 high) of a hash."""
    if k not in (0, 1):
        raise ValueError("a hash holds two words")
    bits = hashed if k == 0 else F.shiftrightunsigned(hashed, 32)
    return (bits.bitwiseAND(F.lit(_LOW_32_BITS))).cast("double") / F.lit(_TWO_POW_32)


def choice(u: Column, values: Sequence) -> Column:
    """Pick ``values[floor(u * k)]`` for a uniform ``u``; each value has chance 1/k."""
    index = (F.floor(u * F.lit(float(len(values)))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def between(u: Column, low: float | Column, high: float | Column) -> Column:
    """Uniform value on [low, high) for a uniform ``u``."""
    lo = low if isinstance(low, Column) else F.lit(float(low))
    hi = high if isinstance(high, Column) else F.lit(float(high))
    return lo + u * (hi - lo)
