"""A market table stored in the order of traded volume, with an index of its files.

The rows are range-partitioned and sorted by volume (largest first, NaN before all
numbers, null last) and record id, so every file holds one unbroken stretch of
that order. The index has one row per file: a query for the largest trades finds
there which files can hold them and opens no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinframe.operators.ordering import preview
from coinframe.schema import RECORD_COLUMNS, RECORD_SCHEMA
from coinframe.sources.workspace import materialize

ROWS_PER_FILE = 5_000_000
# Also a small table is cut, so that its top can be read alone.
MIN_FILES = 32


def store_by_volume(records: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write ``records`` to the new folder ``path/rows`` by descending volume, and
    their index to ``path/files``; returns the index.

    All rows are kept, and copies of one record lie in the same file. The index
    numbers the files from 1 and gives each one's row count and the volume and
    record id of its first and last row.
    """
    files = max(MIN_FILES, -(-records.count() // rows_per_file))
    order = [F.col("volume_usd").desc_nulls_last(), F.col("record_id").asc_nulls_last()]
    rows = records.select(*RECORD_COLUMNS).repartitionByRange(files, *order).sortWithinPartitions(*order)
    rows.write.parquet(f"{path}/rows")

    stored = records.sparkSession.read.schema(RECORD_SCHEMA).parquet(f"{path}/rows")
    # Ascending counterpart of the order above.
    place = F.expr("struct(volume_usd IS NULL, NOT isnan(volume_usd), -volume_usd, record_id)")
    row = F.struct("volume_usd", "record_id")
    index = (
        stored.select("volume_usd", "record_id", F.col("_metadata.file_name").alias("stored_as"))
        .groupBy("stored_as")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(place).alias("place"),
            F.min_by(row, place).alias("first"),
            F.max_by(row, place).alias("last"),
        )
        # One row per file is left, so one task can number them.
        .select(
            F.row_number().over(Window.orderBy("place")).cast("long").alias("file_no"),
            "row_count",
            F.col("first.volume_usd").alias("first_volume_usd"),
            F.col("first.record_id").alias("first_record_id"),
            F.col("last.volume_usd").alias("last_volume_usd"),
            F.col("last.record_id").alias("last_record_id"),
            "stored_as",
        )
    )
    return materialize(index, f"{path}/files")


def largest_trades(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the largest volume of a table that ``store_by_volume``
    wrote, read from only as many files as hold ``n`` rows."""
    index = spark.read.parquet(f"{path}/files")
    earlier = F.sum("row_count").over(Window.orderBy("file_no")) - F.col("row_count")
    names = [row.stored_as for row in index.withColumn("earlier", earlier).where(F.col("earlier") < n).collect()]
    if not names:
        return spark.createDataFrame([], RECORD_SCHEMA)
    return preview(spark.read.schema(RECORD_SCHEMA).parquet(*[f"{path}/rows/{name}" for name in names]), n)
