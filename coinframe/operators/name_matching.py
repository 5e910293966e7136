"""Likely profiles for exchange names that no profile has.

Names are compared in a folded form: without white space, control and invisible
characters, in lower case, with accents composed. Two names within ``d`` edits
share a piece: of ``d + 1`` pieces that one of them is cut into, an edit can touch
``d`` at most, and the untouched one lies at most ``d`` places away in the other.
Names are joined on such pieces, and only names that share one are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.operators.joins import broadcast_if_small


def fold_name(name: str) -> str:
    """``name`` without separators, control and format characters, in lower case and NFC."""
    seen = (c for c in name if unicodedata.category(c)[0] != "Z" and unicodedata.category(c) not in ("Cc", "Cf"))
    return unicodedata.normalize("NFC", "".join(seen).lower())


def _folded(df: DataFrame, name: str) -> DataFrame:
    def fold(names: pd.Series) -> pd.Series:
        return names.map(fold_name)

    return df.withColumn("folded", F.pandas_udf(fold, "string")(name)).withColumn("size", F.length("folded"))


def similar_names(names: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """``exchange``, ``suggested_exchange`` and ``distance`` for every name in
    ``names`` and each name in ``known`` within ``max_distance`` edits of it."""
    pieces = max_distance + 1
    cut = f"sequence(0, {max_distance})"
    start, end = f"(piece * known_size DIV {pieces})", f"((piece + 1) * known_size DIV {pieces})"
    targets = (
        _folded(known.selectExpr("exchange AS suggested_exchange"), "suggested_exchange")
        .selectExpr("suggested_exchange", "folded AS known_folded", "size AS known_size", f"explode({cut}) AS piece")
        .selectExpr("*", f"substring(known_folded, CAST({start} + 1 AS INT), CAST({end} - {start} AS INT)) AS text")
    )
    sizes = f"sequence(greatest(size - {max_distance}, 0), size + {max_distance})"
    probes = (
        _folded(names.select("exchange"), "exchange")
        .selectExpr("exchange", "folded", "size", f"explode({sizes}) AS known_size")
        .selectExpr("*", f"explode({cut}) AS piece")
        .selectExpr("*", f"explode(sequence(-{max_distance}, {max_distance})) AS shift")
        .where(f"{start} + shift >= 0 AND {end} + shift <= size")
        .selectExpr("*", f"substring(folded, CAST({start} + shift + 1 AS INT), CAST({end} - {start} AS INT)) AS text")
        .select("exchange", "folded", "known_size", "piece", "text")
        .distinct()
    )
    distance = F.levenshtein("folded", "known_folded", max_distance)
    near = probes.join(broadcast_if_small(targets), ["known_size", "piece", "text"])
    return near.select("exchange", "suggested_exchange", distance.alias("distance")).where("distance >= 0").distinct()


def suggest_exchanges(records: DataFrame, exchanges: DataFrame, max_distance: int = 2) -> DataFrame:
    """Each exchange name in ``records`` that no profile has, with the nearest profile.

    ``record_count`` counts copies of a record once. Of equally near profiles the
    first by name is suggested; beyond ``max_distance`` edits there is none, and
    the suggestion and its distance are null. Records without a name are left out.
    """
    known = exchanges.select("exchange").where("exchange IS NOT NULL").distinct()
    unknown = records.select("exchange", "record_id").where("exchange IS NOT NULL")
    unknown = unknown.join(broadcast_if_small(known), "exchange", "left_anti").distinct()
    counts = unknown.groupBy("exchange").agg(F.count(F.lit(1)).alias("record_count"))
    nearest = similar_names(counts, known, max_distance).groupBy("exchange").agg(
        F.min(F.struct("distance", "suggested_exchange")).alias("best")
    )
    return counts.join(nearest, "exchange", "left").select(
        "exchange", "record_count", "best.suggested_exchange", "best.distance"
    )
