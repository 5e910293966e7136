"""Type evidence of export files, kept so that new files need no scan of old ones.

For each file and column the store holds how many cells are filled and the
narrowest type that fits them all. Types combine in any order: int widens to
bigint, both to double, and any other mix is text. The types of all files
together therefore follow from the stored rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.functions import csv_cells as C
from coinframe.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from coinframe.sources.export_lines import checked_lines, header_names

_EVIDENCE = "file_name string, column_name string, position int, filled_cells long, data_type string"


def combined_type(kinds: Column) -> Column:
    """The narrowest type for cells of all the types in an array of distinct
    names; null for an empty array."""

    def only(*names: str) -> Column:
        return F.size(F.array_except(kinds, F.array(*map(F.lit, names)))) == 0

    return (
        F.when(F.size(kinds) <= 1, F.get(kinds, F.lit(0)))
        .when(only("int", "bigint"), F.lit("bigint"))
        .when(only("int", "bigint", "double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )


def type_evidence(lines: DataFrame, max_broadcast_files: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per file and column that its header names.

    ``position`` is the column's 1-based place in that header, ``filled_cells``
    counts its non-empty cells and ``data_type`` is the narrowest type they all
    parse as, null if there are none. Copies of a line count once; lines with
    another number of cells than their header count for nothing.
    """
    checked = checked_lines(lines, max_broadcast_files=max_broadcast_files).where(F.col("fits"))
    cells = checked.selectExpr("file_name", "posexplode(cells) AS (pos, cell)")
    values = cells.selectExpr("file_name", "pos", f"{C.cell_value('cell')} AS value").where(C.has_text("value"))
    found = values.groupBy("file_name", "pos").agg(
        F.count(F.lit(1)).alias("filled"), F.collect_set(F.expr(C.narrowest_type("value"))).alias("kinds")
    )
    named = header_names(lines).selectExpr("file_name", "posexplode(header) AS (pos, column_name)")
    # A header may name a column twice; both places are evidence for it.
    return (
        named.join(found, ["file_name", "pos"], "left")
        .groupBy("file_name", "column_name")
        .agg(
            (F.min("pos") + 1).cast("int").alias("position"),
            F.coalesce(F.sum("filled"), F.lit(0)).alias("filled_cells"),
            combined_type(F.array_distinct(F.flatten(F.collect_list("kinds")))).alias("data_type"),
        )
    )


def add_evidence(lines: DataFrame, path: str) -> DataFrame:
    """Store the evidence of the files in ``lines`` that ``path`` has none of yet,
    and return the whole store. Cells of files already stored are not parsed."""
    stored = stored_evidence(lines.sparkSession, path)
    if stored is not None:
        known = broadcast_if_small(stored.select("file_name").distinct())
        lines = lines.join(known, "file_name", "left_anti")
    type_evidence(lines).write.mode("append").parquet(path)
    return stored_evidence(lines.sparkSession, path)


def stored_evidence(spark: SparkSession, path: str) -> DataFrame | None:
    """The evidence stored at ``path``; None before the first file."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema(_EVIDENCE).parquet(path)


def schema_from_evidence(evidence: DataFrame) -> DataFrame:
    """Position, name and type of every export column, as a scan of all the files
    would infer them; columns without a filled cell are text."""
    return (
        evidence.groupBy("column_name")
        .agg(
            F.min_by("position", "file_name").alias("position"),
            F.coalesce(combined_type(F.collect_set("data_type")), F.lit("string")).alias("data_type"),
        )
        .select("position", "column_name", "data_type")
        .orderBy("position", "column_name")
    )
