"""Sums of doubles that do not depend on the order of addition.

Adding doubles rounds after every step, so a total can differ in its last bits
from one run to the next. Here every double is written as an integer times a
power of two that its size range fixes. Integers add exactly in any order, and
each total is rounded once, at the end, to the nearest double (ties to even).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each range of sizes spans 16 powers of two: range r holds 2**(16 r) up to
# 2**(16 r + 16). Doubles reach from range -68 to range 63.
_RANGE_BITS = 16
_LOWEST_RANGE = -68
# A double of range r is a whole multiple of 2**(16 r - 53), below 2**70 of them;
# the count is kept as two integers, the lower one of 35 bits.
_FRACTION_BITS = 53
_LOW_BITS = 35


def _round_once(ranges, special):
    """The total of per-range integers as the nearest double."""
    if special is not None:
        return special
    units = 0
    for part in ranges:
        if part["high"] is not None:
            count = (int(part["high"]) << _LOW_BITS) + int(part["low"])
            units += count << _RANGE_BITS * (part["size_range"] - _LOWEST_RANGE)
    try:
        return units / (1 << _FRACTION_BITS - _RANGE_BITS * _LOWEST_RANGE)
    except OverflowError:
        return math.inf if units > 0 else -math.inf


def exact_sum(df: DataFrame, keys: list[str], value: str, total: str) -> DataFrame:
    """``keys``, ``row_count`` and the exact sum of the doubles ``value`` per group.

    Nulls add nothing, and a group without values has the sum 0. NaN and
    infinities give what any order of addition gives. Tasks combine their rows
    first, so a group of any size leaves at most 133 short rows per task.
    """
    v = f"`{value}`"
    finite = f"abs({v}) < double('Infinity')"
    ranged = df.selectExpr(
        *[f"`{key}`" for key in keys],
        f"CASE WHEN {finite} THEN {v} END AS finite",
        f"CASE WHEN NOT {finite} THEN {v} END AS special",
        f"CASE WHEN {finite} THEN coalesce(CAST(floor(log2(abs({v})) / {_RANGE_BITS}) AS INT), 0) END AS size_range",
    )
    # The power of two can lie beyond a double's own range, so it is applied in halves.
    shift = f"({_FRACTION_BITS} - {_RANGE_BITS} * size_range)"
    half = f"({shift} DIV 2)"
    units = ranged.selectExpr("*", f"finite * pow(2D, {half}) * pow(2D, {shift} - {half}) AS units")
    high = units.selectExpr("*", f"floor(units / {2.0**_LOW_BITS}D) AS high")
    per_range = high.groupBy(*keys, "size_range").agg(
        F.expr("sum(CAST(high AS DECIMAL(20, 0)))").alias("high"),
        F.expr(f"sum(CAST(CAST(units - high * {2.0**_LOW_BITS}D AS BIGINT) AS DECIMAL(20, 0)))").alias("low"),
        F.sum("special").alias("special"),
        F.count(F.lit(1)).alias("row_count"),
    )
    totals = per_range.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.collect_list(F.struct("size_range", "high", "low")).alias("ranges"),
        F.sum("special").alias("special"),
    )
    return totals.select(*keys, "row_count", F.udf(_round_once, "double")("ranges", "special").alias(total))
