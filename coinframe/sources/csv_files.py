"""Comma-separated files: writing result tables and reading them back.

The options make a write-then-read round trip lossless:

* quotes inside a cell are doubled (RFC 4180), not backslash-escaped;
* leading and trailing white space is kept on write and on read;
* timestamps carry all six fraction digits (``MICROSECOND_TIMESTAMPS``);
  tables of whole seconds may use the export dialect ``EXPORT_TIMESTAMPS``;
* null is written as an empty cell and the empty string as ``""``. On read,
  only an unquoted empty cell becomes null: the null marker is set to U+0000,
  which the reader returns for an unquoted empty cell, while ``""`` reads as
  the empty string. A text made of U+0000 alone is written with one more, which
  reading takes away again;
* records may span lines (a value can hold a line break), so files are read
  whole; ``max_records_per_file`` keeps them small enough to parallelise.

Doubles are written in their shortest round-trip form, NaN and infinities
as words, so they read back bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps with all six fraction digits: lossless for any value.
MICROSECOND_TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# The market export dialect, 'YYYY-MM-DD HH:MM:SS': lossless for whole
# seconds, and what the export-line scan accepts.
EXPORT_TIMESTAMPS = "yyyy-MM-dd HH:mm:ss"

_COMMON_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {**_COMMON_OPTIONS, "lineSep": "\n", "encoding": "UTF-8"}
_READ_OPTIONS = {**_COMMON_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "mode": "FAILFAST"}

# Upper bound on rows per written file.
DEFAULT_MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    header: bool = True,
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
    timestamp_format: str = MICROSECOND_TIMESTAMPS,
    order_by: list | None = None,
) -> str:
    """Write ``df`` as comma-separated files into ``path``, replacing only that
    folder's contents.

    ``single_file`` writes exactly one data file through one task and keeps
    the row order of a sorted ``df``; use it for small results only. With
    ``order_by`` the rows are sorted inside that one task, which needs no
    range-partitioning pass. Without ``single_file`` every task writes its own
    part files and no order is kept.
    """
    out = _texts_changed(df, "concat('\\0', {0})", least=1)
    out = out.coalesce(1) if single_file else out
    if single_file and order_by:
        out = out.sortWithinPartitions(*order_by)
    writer = out.write.mode("overwrite").option("header", str(bool(header)).lower())
    for key, value in _WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer = writer.option("timestampFormat", timestamp_format).option("timestampNTZFormat", timestamp_format)
    if not single_file and max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    timestamp_format: str = MICROSECOND_TIMESTAMPS,
) -> DataFrame:
    """Read comma-separated files, such as those ``write_csv`` writes.

    With a declared ``schema`` and a header, column names are checked against
    the schema instead of trusted by position, and a malformed record fails
    the read. Without one, column types are inferred from the data in an
    extra pass over the files; prefer a schema for large inputs.
    """
    reader = spark.read.option("header", str(bool(header)).lower())
    if schema is not None:
        reader = reader.schema(schema)
        if header:
            reader = reader.option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    for key, value in _READ_OPTIONS.items():
        reader = reader.option(key, value)
    reader = reader.option("timestampFormat", timestamp_format).option("timestampNTZFormat", timestamp_format)
    return _texts_changed(reader.csv(path), "substring({0}, 2)", least=2)


def _texts_changed(df: DataFrame, change: str, least: int) -> DataFrame:
    """``df`` with ``change`` applied to texts of ``least`` or more U+0000 and nothing else."""
    columns = []
    for field in df.schema.fields:
        name = f"`{field.name.replace('`', '``')}`"
        if isinstance(field.dataType, T.StringType):
            # Hardly a text starts so, and the others are not read any further.
            marks = f"startswith({name}, repeat('\\0', {least})) AND trim(BOTH '\\0' FROM {name}) = ''"
            columns.append(F.expr(f"CASE WHEN {marks} THEN {change.format(name)} ELSE {name} END").alias(field.name))
        else:
            columns.append(F.col(name))
    return df.select(*columns)
