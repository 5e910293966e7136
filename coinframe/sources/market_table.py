"""A market table that grows by deliveries of export lines, and its load audit.

``MarketTable`` keeps every record once, however often its file is sent. Rows lie
in a fixed number of parts: record ids that follow each other share a part, since
one delivery brings such runs of ids. A delivery is compared only with the parts
that its ids fall in, and writes anew only those it changes. Written folders are
never altered. A short list names the folder that holds each part now; it
gets its new rows last, so a merge that fails halfway leaves the table as it was.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.functions.exact_sums import exact_sum
from coinframe.schema import EXPORT_SCHEMA
from coinframe.sources.export_lines import classify_lines, validate_export_lines
from coinframe.sources.workspace import materialize

# Where a record comes from. Files of equal name but another origin are other files.
SOURCE_FIELDS = [
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("origin", T.IntegerType()),
]
_STORED = T.StructType(SOURCE_FIELDS + EXPORT_SCHEMA.fields)
_PARTS = "version long, part int, folder string, parts int"
_QUARANTINED = "origin int, file_name string, line_no long, reason string, bad_column string, line string"

# Ids per run, and rows that a part should hold when the table is first filled.
IDS_PER_RUN = 10_000
ROWS_PER_PART = 5_000_000


def _place() -> Column:
    """What decides between lines with one record id: the first place is taken."""
    return F.struct("file_name", "line_no", "origin")


class MarketTable:
    """Typed market records under the folder ``path``, merged delivery by delivery.

    ``parts`` fixes the number of parts when the table gets its first rows; by
    default it follows from their number. One merge runs at a time.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._wanted_parts = parts

    def _stored(self, folder: str, schema: str) -> DataFrame:
        """The Parquet rows in a folder of the table, none before its first write."""
        location = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        if not location.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(location):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}")

    def current_parts(self) -> dict[int, str]:
        """The folder that holds each part now; as many entries as the table has parts."""
        newest = self._stored("parts", _PARTS).groupBy("part").agg(F.max_by("folder", "version").alias("folder"))
        return {row.part: row.folder for row in newest.collect()}

    def _read(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], _STORED)
        paths = [f"{self.path}/rows/{folder}/part={part}" for part, folder in folders.items()]
        return self.spark.read.schema(_STORED).parquet(*paths)

    def records(self) -> DataFrame:
        """Every record once, with the file and line it comes from."""
        return self._read(self.current_parts()).drop("origin")

    def quarantined(self) -> DataFrame:
        """Lines of all deliveries that were turned away, with their reason."""
        return self._stored("quarantined", _QUARANTINED).distinct()

    def merge(self, deliveries: dict[int, DataFrame]) -> list[int]:
        """Take in export lines, given by origin; returns the parts written anew.

        Of all good lines with one record id, in this and earlier deliveries, the
        first by file name (in code-point order), line number and origin is taken
        whole. A delivery that is merged again therefore changes nothing. Lines
        that fail a check or name no record go to ``quarantined``.
        """
        folder = uuid.uuid4().hex[:12]
        work = f"{self.path}/work/{folder}"
        checked = {
            origin: validate_export_lines(lines, f"{work}/{origin}", require_id=True)
            for origin, lines in deliveries.items()
        }
        bad = [c.quarantined.withColumn("origin", F.lit(origin)) for origin, c in checked.items()]
        reduce(DataFrame.unionByName, bad).write.mode("append").parquet(f"{self.path}/quarantined")

        good = [c.valid.withColumn("origin", F.lit(origin)) for origin, c in checked.items()]
        lines = reduce(DataFrame.unionByName, good)
        listed = self._stored("parts", _PARTS).agg(F.max("version").alias("version"), F.max("parts").alias("parts")).first()
        parts = listed.parts or self._wanted_parts or max(
            self.spark.sparkContext.defaultParallelism, -(-lines.count() // ROWS_PER_PART)
        )
        run = F.floor(F.col("record_id") / F.lit(IDS_PER_RUN))
        part = F.pmod(F.xxhash64(run), F.lit(parts)).cast("int")
        first = lines.groupBy("record_id").agg(F.min_by(F.struct(*_STORED.fieldNames()), _place()).alias("line"))
        arrived = materialize(first.select("line.*").withColumn("part", part), f"{work}/arrived")

        now = self.current_parts()
        touched = {row.part for row in arrived.select("part").distinct().collect()}
        held = self._read({p: now[p] for p in touched & now.keys()})
        places = held.select("record_id", _place().alias("held"))
        better = arrived.join(places, "record_id", "left").where(F.col("held").isNull() | (_place() < F.col("held")))
        changes = materialize(better.drop("held"), f"{work}/changes")
        changed = sorted(row.part for row in changes.select("part").distinct().collect())
        if not changed:
            return []
        kept = self._read({p: now[p] for p in changed if p in now}).join(changes.select("record_id"), "record_id", "left_anti")
        rows = kept.withColumn("part", part).unionByName(changes)
        rows.repartition("part").write.partitionBy("part").parquet(f"{self.path}/rows/{folder}")
        version = (listed.version or 0) + 1
        entries = self.spark.createDataFrame([(version, p, folder, parts) for p in changed], _PARTS)
        entries.coalesce(1).write.mode("append").parquet(f"{self.path}/parts")
        return changed


def audit_load(lines: DataFrame, output_dir: str) -> DataFrame:
    """What became of every data line of each export file when the table is loaded.

    One row per file: lines that are not blank, those quarantined, those whose
    record came from another line, those loaded, and the loaded volume. That
    control total is an exact sum, equal to the last bit on every run. The
    checked lines are kept in ``output_dir``.
    """
    checked = classify_lines(lines, require_id=True).select("file_name", "line_no", "status", "record_id", "volume_usd")
    checked = materialize(checked, f"{output_dir.rstrip('/')}/checked")
    good = checked.where(F.col("status") == F.lit("valid"))
    loaded = good.groupBy("record_id").agg(F.min(F.struct("file_name", "line_no", "volume_usd")).alias("line"))
    totals = exact_sum(loaded.select("line.*"), ["file_name"], "volume_usd", "loaded_volume_usd")
    counts = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("status") == F.lit("quarantined")).alias("quarantined_lines")
    )
    files = lines.select("file_name").distinct().join(counts, "file_name", "left").join(totals, "file_name", "left")
    return files.na.fill(0).selectExpr(
        "file_name",
        "data_lines",
        "quarantined_lines",
        "data_lines - quarantined_lines - row_count AS repeated_lines",
        "row_count AS loaded_lines",
        "loaded_volume_usd",
    )
