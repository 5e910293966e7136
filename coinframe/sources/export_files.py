"""Raw export files on storage: stored from a table, and read as numbered lines.

``read_export_lines`` turns comma-separated export files into the
``(file_name, line_no, line)`` table that ``export_lines`` scans, validates
and types. Files are read with Spark's text source, so a large file is split
across tasks. A line's number is its split's offset in the file plus its
place in the split:

1. every line gets ``monotonically_increasing_id()``, which counts up, without
   gaps, through the lines of one split (one task reads a split in order);
2. one small row per split holds its line count and first id; a running sum
   over the splits of a file, in offset order, gives each split's first line
   number (a window over the split table, not over the lines), and the table is
   written to the shared folder, so that the text is read twice in all;
3. the split table is joined back (broadcast behind a size check) and each
   line's number is ``first line + id - first id``.

No shuffle of the lines, and no file is ever gathered into one task. Lines end
at ``\\n`` or ``\\r\\n`` and lose that ending; a carriage return alone ends no
line. The reader also drops a UTF-8 byte-order mark at the start of a file.

``store_files`` writes the rows of a table as such files, each task its own.
Spark's text writer would end every file with a line feed, so the files are
written with Arrow's file systems, which reach local and shared folders, HDFS
and object stores alike.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinframe.operators.joins import broadcast_if_small
from coinframe.sources.workspace import fresh_dir, materialize

# The split table has one narrow row per file split (a path and three
# numbers, about 130 MB per million rows), so it may be broadcast up to a
# million rows: 128 TB of input at 128 MB per split before the line join
# would fall back to shuffling every line.
SPLIT_BROADCAST_LIMIT = 1_000_000


def _decoded_name(name):
    """The file name as written: the file source reports it percent-encoded
    (a space as %20); ``+`` is protected first, since it is literal there."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_export_lines(
    spark: SparkSession,
    path: str | list[str],
    max_broadcast_splits: int = SPLIT_BROADCAST_LIMIT,
    keep_returns: bool = False,
) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the files at ``path``.

    ``file_name`` is the file's base name, as the export names it; files of
    the same name in different folders would share line keys, so read one
    export folder at a time. ``keep_returns`` leaves a carriage return before
    the line feed in the line.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        (F.col("value") if keep_returns else F.regexp_replace("value", r"\r\z", "")).alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    splits = raw.groupBy("file_path", "split_start").agg(
        F.count(F.lit(1)).alias("lines"), F.min("row_id").alias("first_id")
    )
    in_file = Window.partitionBy("file_path").orderBy("split_start")
    # The file name is decoded here, once per split rather than per line.
    splits = splits.select(
        "file_path",
        "split_start",
        _decoded_name(F.element_at(F.split(F.col("file_path"), "/"), -1)).alias("file_name"),
        "first_id",
        (F.sum("lines").over(in_file) - F.col("lines") + F.lit(1)).alias("first_line"),
    )
    splits = materialize(splits, fresh_dir(spark, "file_splits"))
    numbered = raw.join(broadcast_if_small(splits, max_broadcast_splits), ["file_path", "split_start"])
    return numbered.select(
        "file_name",
        (F.col("first_line") + F.col("row_id") - F.col("first_id")).alias("line_no"),
        "line",
    )


def stage_export_lines(
    spark: SparkSession,
    path: str | list[str],
    table_dir: str,
    max_broadcast_splits: int = SPLIT_BROADCAST_LIMIT,
) -> DataFrame:
    """Number the lines of the export files at ``path`` once and keep them
    as a Parquet lines table in ``table_dir`` (replacing that folder).

    Returns the table read back. Later jobs read it column by column, find
    header lines through the Parquet filter on ``line_no``, and never redo
    the numbering, which needs two passes over the text.
    """
    read_export_lines(spark, path, max_broadcast_splits).write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def stored_name(name: str) -> str:
    """The name under which a file is stored: percent-encoded where a path
    would be misread, or where Spark would take the file for a hidden one."""
    safe = quote(name, safe=" ()[],;=+@!&'~")
    return f"%{ord(name[0]):02X}{safe[1:]}" if name[:1] in (".", "_") else safe


def store_files(files: DataFrame, folder: str, file_name: str = "file_name", content: str = "content") -> int:
    """Write each row's ``content`` unchanged, in UTF-8, as a file in ``folder``;
    returns the number of files.

    Names must be unique. A null content gives an empty file, and rows without
    a name are left out. A file appears under its name only when it is complete,
    so a task that runs twice leaves the same files. Other columns are ignored.
    """

    spark = files.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    # A path without a scheme lies on the cluster's default file system.
    location = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    location = location.replace("file:/", "file:///", 1) if not location.startswith("file://") else location
    system, root = fs.FileSystem.from_uri(location)
    system.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(location)
        for batch in batches:
            names = batch.column("name")
            for name, text in zip(names, batch.column("content")):
                unfinished = f"{root}/.{uuid.uuid4().hex}"
                with system.open_output_stream(unfinished, compression=None) as out:
                    out.write(text.as_buffer() if text.is_valid else b"")
                system.move(unfinished, f"{root}/{stored_name(name.as_py())}")
            yield pa.RecordBatch.from_arrays([names], names=["name"])

    given = files.where(F.col(file_name).isNotNull()).select(F.col(file_name).alias("name"), F.col(content).alias("content"))
    return given.mapInArrow(write, "name string").count()


def read_stored_lines(spark: SparkSession, folder: str, max_broadcast_splits: int = SPLIT_BROADCAST_LIMIT) -> DataFrame:
    """``read_export_lines`` of a folder that ``store_files`` wrote, with the
    files' given names."""
    lines = read_export_lines(spark, folder, max_broadcast_splits, keep_returns=True)
    return lines.withColumn("file_name", _decoded_name(F.col("file_name")))
