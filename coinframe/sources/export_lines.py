"""Market export files stored line by line: scan, validate and infer types.

Input is a table ``(file_name, line_no, line)`` holding comma-separated
export files, one row per text line, line 1 being each file's header. Files
may list their columns in any order, so every data line is bound to the
header of its own file and cells are picked by column name.

Plan shape. Headers are one row per file, about 1/2000 of the lines. When a
cheap count of files shows they are few, they are broadcast, and the one
shuffle of the lines is the hash aggregate that collapses copies of a line
(equal ``file_name`` and ``line_no``, hence equal rows), keyed on the whole
row, so it spreads evenly however large one file is. When files are many,
the lines are shuffled once by ``(file_name, salt)``, where files larger than
a threshold are split over several salts and their header rows repeated per
salt; collapsing copies and the sort-merge join with the headers both reuse
that one partitioning. Either way the parsing runs after the shuffle, on
every core. All splitting
and typing are Spark SQL expressions (see ``coinframe.functions.csv_cells``);
no Python runs per line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.functions import csv_cells as C
from coinframe.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from coinframe.operators.layout import spread_small_input
from coinframe.schema import EXPORT_SCHEMA
from coinframe.sources.workspace import materialize

LINE_KEYS = ["file_name", "line_no"]

_CELL_TYPE_NAMES = {
    T.LongType(): "bigint",
    T.IntegerType(): "int",
    T.DoubleType(): "double",
    T.TimestampNTZType(): "timestamp",
    T.BooleanType(): "boolean",
    T.StringType(): "string",
}

# Cell type of each known export column, by name.
EXPORT_CELL_TYPES = {f.name: _CELL_TYPE_NAMES[f.dataType] for f in EXPORT_SCHEMA.fields}

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "string": T.StringType(),
}

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
NO_RECORD_ID = "no_record_id"
QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "bad_column", "line"]


def _position_column(name: str) -> str:
    return f"`pos__{name}`"


def header_names(lines: DataFrame) -> DataFrame:
    """``(file_name, header)``: the column names of every file's readable
    header line. Copies of a header line are identical rows and collapse."""
    text = C.strip_line_marks("line")
    return (
        lines.where(F.col("line_no") == F.lit(1))
        .selectExpr("file_name", f"{text} AS text")
        .distinct()
        .where(C.is_well_formed("text"))
        .selectExpr("file_name", f"{C.split_cells('text')} AS header")
    )


def _header_table(lines: DataFrame) -> DataFrame:
    """One row per file: its header's column names, their count, and per
    known column its 0-based cell position (-1 when the header lacks it)."""
    return header_names(lines).selectExpr(
        "file_name",
        "header",
        "size(header) AS n_cols",
        *[
            f"CAST(array_position(header, {C.sql_string(name)}) - 1 AS INT) AS {_position_column(name)}"
            for name in EXPORT_CELL_TYPES
        ],
    )


def _with_cells(data: DataFrame) -> DataFrame:
    """Non-blank lines with their raw ``cells`` (other columns kept)."""
    text = C.strip_line_marks("line")
    kept = [c for c in data.columns if c != "line"]
    return (
        data.selectExpr("*", f"{text} AS text")
        .where(F.col("text") != F.lit(""))
        .selectExpr(
            *kept,
            "line",
            # A line with a quote left open gets no cells, so it never fits.
            f"{C.line_cells('text')} AS cells",
        )
    )


def _salted(
    lines: DataFrame, data: DataFrame, headers: DataFrame, hot_file_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Data lines and headers with a ``salt`` column that splits hot files.

    A file with more than ``hot_file_lines`` lines gets ``ceil(lines /
    hot_file_lines)`` salts: its lines are spread over them by a hash of the
    line number, and its header row is repeated once per salt. Other files
    have the single salt 0. Finding hot files is one narrow aggregate over
    ``file_name``; their list, a few rows, is broadcast after a size check.
    """
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    hot = per_file.where(F.col("n") > F.lit(hot_file_lines)).select(
        "file_name", F.ceil(F.col("n") / F.lit(hot_file_lines)).cast("int").alias("salts")
    )
    hot = broadcast_if_small(hot)
    data = (
        data.join(hot, "file_name", "left")
        .withColumn(
            "salt",
            F.when(F.col("salts").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64("line_no"), F.col("salts").cast("bigint")).cast("int")
            ),
        )
        .drop("salts")
    )
    headers = (
        headers.join(hot, "file_name", "left")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - F.lit(1))))
        .drop("salts")
    )
    return data, headers


def count_files(lines: DataFrame, limit: int) -> int:
    """Number of header lines, counted up to ``limit + 1`` from two narrow
    columns: enough to decide whether the headers may be broadcast."""
    return lines.where(F.col("line_no") == F.lit(1)).select("file_name").limit(limit + 1).count()


# A file with more lines than this is split across several tasks when the
# lines are shuffled by file.
HOT_FILE_LINES = 1_000_000


def checked_lines(
    lines: DataFrame,
    dedupe: bool = True,
    max_broadcast_files: int = BROADCAST_ROW_LIMIT,
    hot_file_lines: int = HOT_FILE_LINES,
    known_files: int | None = None,
    keep_headless: bool = False,
) -> DataFrame:
    """Every non-blank data line with its file's header attached.

    Columns: ``file_name, line_no, line`` (as stored), ``header`` (names),
    ``n_cols``, ``pos__<column>`` per known column, ``quoted`` and
    ``cells`` (see ``csv_cells.line_cells``; null when a quote is left open)
    and ``fits`` (as many cells as the header). Lines of files without a
    readable header are left out, or with ``keep_headless`` kept as lines that
    do not fit. ``dedupe`` collapses copies of a line.

    With few files (at most ``max_broadcast_files``, counted first) the
    headers are broadcast, and the only shuffle is the one that collapses
    copies. With more, the lines are shuffled once by file, hot files split
    by salt (see ``_salted``); collapsing copies and the sort-merge join
    with the headers both reuse that partitioning. ``known_files``, an upper
    bound on the number of files when the caller has one, skips the count.
    """
    how = "left" if keep_headless else "inner"
    data = lines.where(F.col("line_no") > F.lit(1)).select("file_name", "line_no", "line")
    headers = _header_table(lines)
    # Count files from two narrow columns before deciding to broadcast.
    files = known_files if known_files is not None else count_files(lines, max_broadcast_files)
    if files <= max_broadcast_files:
        # Parsing is CPU-heavy: make sure it runs on every core. The distinct
        # shuffles the lines anyway; without it a small input is spread.
        data = data.distinct() if dedupe else spread_small_input(data)
        joined = _with_cells(data).join(F.broadcast(headers), "file_name", how)
    else:
        data, headers = _salted(lines, data, headers, hot_file_lines)
        data = data.repartition("file_name", "salt")
        if dedupe:
            data = data.distinct()
        joined = _with_cells(data).join(headers, ["file_name", "salt"], how).drop("salt")
    fits = "coalesce(size(cells) = n_cols, false)"
    # Cells of a line that does not fit its header are dropped, so nothing
    # is bound from them.
    others = [c for c in joined.columns if c != "cells"]
    return joined.selectExpr(*others, f"CASE WHEN {fits} THEN cells END AS cells", f"{fits} AS fits")


def bound_value(name: str) -> str:
    """SQL text of the cell of known column ``name`` on a checked line."""
    return C.bound_cell("cells", _position_column(name))


def _value_column(name: str) -> str:
    return f"`value__{name}`"


def _bound_values() -> list[str]:
    """SQL binding the text of every known export column on a checked line."""
    return [f"{bound_value(name)} AS {_value_column(name)}" for name in EXPORT_CELL_TYPES]


def _typed_columns() -> list[str]:
    """SQL of the fourteen export columns parsed from the bound values (see
    ``_bound_values``). Empty cells are null, quoted ones included.

    Binding and typing are two projections: each compiles to a method small
    enough for the JVM to optimise, where one projection doing both would
    not be.
    """
    columns = []
    for f in EXPORT_SCHEMA.fields:
        typed = C.parse_as(_value_column(f.name), EXPORT_CELL_TYPES[f.name])
        if EXPORT_CELL_TYPES[f.name] == "string":
            typed = f"nullif({typed}, '')"
        columns.append(f"{typed} AS `{f.name}`")
    return columns


def scan_export_lines(
    lines: DataFrame,
    max_broadcast_files: int = BROADCAST_ROW_LIMIT,
    known_files: int | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Typed market rows from export lines, bound by each file's header.

    One row per distinct ``(file_name, line_no)`` data line that is well
    formed and has as many cells as its header. Lines numbered from files hold
    no copies: ``dedupe=False`` saves their shuffle. Output columns are
    ``file_name, line_no`` and the fourteen export columns. Empty cells and
    cells that fail their column's type are null; text is kept exactly.
    """
    checked = checked_lines(lines, dedupe, max_broadcast_files=max_broadcast_files, known_files=known_files)
    return typed_rows(checked)


def typed_rows(checked: DataFrame) -> DataFrame:
    """``file_name, line_no`` and the fourteen typed export columns of the
    lines of ``checked_lines`` that fit their header."""
    bound = checked.where(F.col("fits")).selectExpr("file_name", "line_no", *_bound_values())
    return bound.selectExpr("file_name", "line_no", *_typed_columns())


def classify_lines(
    lines: DataFrame, max_broadcast_files: int = BROADCAST_ROW_LIMIT, require_id: bool = False
) -> DataFrame:
    """Every checked data line once, with ``status`` 'valid' or 'quarantined'.

    A line fails with reason ``field_count`` when a quote is left open, its
    file has no readable header or its cell count differs from the header's, else with ``bad_value`` when a
    non-empty cell does not parse as its column's type; ``bad_column`` names
    the first such column in header order (columns the export format does
    not know are text and never fail). With ``require_id``, lines that pass
    but name no record fail with ``no_record_id``. Valid lines carry the typed export
    columns, quarantined ones the reason and the line text as stored.
    """
    checked = checked_lines(lines, dedupe=True, max_broadcast_files=max_broadcast_files, keep_headless=True)
    typed_names = [name for name, kind in EXPORT_CELL_TYPES.items() if kind != "string"]
    bound = checked.selectExpr(
        "file_name", "line_no", "line", "header", "fits", *_bound_values(),
        *[_position_column(name) for name in typed_names],
    )
    # Lines that do not fit have no cells, so their typed columns are null.
    typed = bound.selectExpr(
        "file_name", "line_no", "line", "header", "fits", *_typed_columns(),
        *[_value_column(name) for name in typed_names], *[_position_column(name) for name in typed_names],
    )
    # A cell that holds text but came out null failed its type; the failing
    # cell that comes first in the header names the line's bad column.
    first_bad = "least(" + ", ".join(
        f"CASE WHEN `{n}` IS NULL AND {_value_column(n)} != '' THEN {_position_column(n)} END" for n in typed_names
    ) + ")"
    no_id = f"WHEN record_id IS NULL THEN '{NO_RECORD_ID}' " if require_id else ""
    with_reason = typed.selectExpr(
        "*",
        f"CASE WHEN NOT fits THEN '{FIELD_COUNT}' WHEN {first_bad} IS NOT NULL THEN '{BAD_VALUE}' {no_id}END AS reason",
        f"get(header, {first_bad}) AS bad_column",
    )
    return with_reason.selectExpr(
        "CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status",
        *QUARANTINE_COLUMNS,
        *[f"`{name}`" for name in EXPORT_SCHEMA.fieldNames()],
    )


@dataclass
class ValidatedExport:
    """Both outputs of ``validate_export_lines``, read back from storage."""

    valid: DataFrame
    quarantined: DataFrame
    path: str


def validate_export_lines(
    lines: DataFrame, output_dir: str, max_broadcast_files: int = BROADCAST_ROW_LIMIT, require_id: bool = False
) -> ValidatedExport:
    """Check every export line and write the valid rows as a typed table and
    the quarantined lines with their reason.

    One pass writes a Parquet table partitioned by ``status`` under
    ``output_dir/checked`` (replacing that folder); the two outputs are its two
    partitions, so each checked line lands in exactly one of them.
    """
    path = f"{output_dir.rstrip('/')}/checked"
    classify_lines(lines, max_broadcast_files, require_id).write.mode("overwrite").partitionBy("status").parquet(path)
    spark = lines.sparkSession
    # Declare the schema so an empty side still reads back with its columns.
    stored = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("bad_column", T.StringType()),
            T.StructField("line", T.StringType()),
            *EXPORT_SCHEMA.fields,
            T.StructField("status", T.StringType()),
        ]
    )
    checked = spark.read.schema(stored).parquet(path)
    valid = checked.where(F.col("status") == F.lit("valid")).select(
        "file_name", "line_no", *EXPORT_SCHEMA.fieldNames()
    )
    quarantined = checked.where(F.col("status") == F.lit("quarantined")).select(*QUARANTINE_COLUMNS)
    return ValidatedExport(valid=valid, quarantined=quarantined, path=path)


def load_market_table(lines: DataFrame, output_dir: str) -> ValidatedExport:
    """Each record of the export lines once, written as a typed table under
    ``output_dir/records`` (replacing that folder), with the quarantined lines.

    Of several valid lines with one ``record_id``, the first by file name (in
    code-point order) and line number is taken whole, so files that are sent
    or loaded again add nothing. Lines without an id are quarantined.
    """
    checked = validate_export_lines(lines, output_dir, require_id=True)
    columns = ["file_name", "line_no", *EXPORT_SCHEMA.fieldNames()]
    first = F.min_by(F.struct(*columns), F.struct("file_name", "line_no")).alias("line")
    records = checked.valid.groupBy("record_id").agg(first).select("line.*")
    path = f"{output_dir.rstrip('/')}/records"
    return ValidatedExport(valid=materialize(records, path), quarantined=checked.quarantined, path=path)


def infer_export_schema(
    lines: DataFrame, max_broadcast_files: int = BROADCAST_ROW_LIMIT, known_files: int | None = None
) -> DataFrame:
    """Each header column's 1-based ``position`` (in the first file, by name
    order, whose header names it), ``column_name`` and the ``data_type`` its
    cells support.

    ``data_type`` is the first of int, bigint, double, timestamp, boolean that
    every non-empty cell of the column parses as, in all files; else string.
    Doubles take NaN, Infinity and -Infinity too. Only lines with as many
    cells as their header count. Every test is an idempotent ``bool_and``, so
    copies of a line need no deduplication, and the aggregate combines
    map-side into one small row per column and task.
    """
    checked = checked_lines(lines, dedupe=False, max_broadcast_files=max_broadcast_files, known_files=known_files)
    pairs = checked.where(F.col("fits")).selectExpr("inline(arrays_zip(header, cells))")
    values = pairs.selectExpr("header AS column_name", f"{C.cell_value('cells')} AS value")
    # Each non-empty cell's narrowest type, found in one pass; empty cells
    # have none, so bool_and passes over them.
    kinds = values.selectExpr(
        "column_name", f"CASE WHEN {C.has_text('value')} THEN {C.narrowest_type('value')} END AS kind"
    )
    widening = {
        "is_int": "('int')",
        "is_bigint": "('int', 'bigint')",
        "is_double": "('int', 'bigint', 'double')",
        "is_timestamp": "('timestamp')",
        "is_boolean": "('boolean')",
    }
    stats = kinds.groupBy("column_name").agg(
        F.count("kind").alias("n"),
        *[F.expr(f"bool_and(kind IN {kinds_})").alias(name) for name, kinds_ in widening.items()],
    )
    positions = (
        header_names(lines)
        .selectExpr("file_name", "posexplode(header) AS (pos, column_name)")
        .groupBy("column_name")
        .agg(F.min_by(F.col("pos") + F.lit(1), F.col("file_name")).cast("int").alias("position"))
    )
    data_type = (
        "CASE WHEN coalesce(n, 0) = 0 THEN 'string' WHEN is_int THEN 'int' WHEN is_bigint THEN 'bigint' "
        "WHEN is_double THEN 'double' WHEN is_timestamp THEN 'timestamp' WHEN is_boolean THEN 'boolean' "
        "ELSE 'string' END"
    )
    return (
        positions.join(stats, "column_name", "left")
        .selectExpr("position", "column_name", f"{data_type} AS data_type")
        .orderBy("position", "column_name")
    )


def scan_export_lines_inferred(lines: DataFrame, max_broadcast_files: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Export rows with column types inferred from the data.

    Runs ``infer_export_schema`` first (one pass, like a CSV reader's type
    inference; its result has one small row per column name) and then reads
    every well-formed line of the right length, binding cells by header
    name. Columns follow the first file's header order after
    ``file_name, line_no``; doubles accept NaN and infinities.
    """
    files = count_files(lines, max_broadcast_files)
    inferred = infer_export_schema(lines, max_broadcast_files, known_files=files).collect()
    checked = checked_lines(lines, dedupe=True, max_broadcast_files=max_broadcast_files, known_files=files)
    bound, typed = [], []
    for i, row in enumerate(inferred):
        position = f"CAST(array_position(header, {C.sql_string(row.column_name)}) - 1 AS INT)"
        bound.append(f"{C.bound_cell('cells', position)} AS `value__{i}`")
        parsed = C.parse_as(f"`value__{i}`", row.data_type, special_words=True)
        name = row.column_name.replace("`", "``")
        typed.append(f"CAST({parsed} AS {_SPARK_TYPES[row.data_type].simpleString()}) AS `{name}`")
    values = checked.where(F.col("fits")).selectExpr("file_name", "line_no", *bound)
    return values.selectExpr("file_name", "line_no", *typed)


# DuckDB statements stating what the export-line jobs return over the
# market_csv_lines view. DuckDB's regular expressions (RE2) take the same
# grammar without possessive quantifiers.
_DUCK_CELL = '"[^"]*(?:""[^"]*)*"|[^,"]*'
_DUCK_LINE = f"({_DUCK_CELL})(,({_DUCK_CELL}))*"


def _duck_strip(line: str) -> str:
    no_bom = f"(CASE WHEN starts_with({line}, chr(65279)) THEN substr({line}, 2) ELSE {line} END)"
    return f"(CASE WHEN ends_with({no_bom}, chr(13)) THEN substr({no_bom}, 1, length({no_bom}) - 1) ELSE {no_bom} END)"


def _duck_cells(text: str) -> str:
    unquoted = (
        "CASE WHEN c = '' THEN NULL "
        """WHEN starts_with(c, '"') THEN replace(substr(c, 2, length(c) - 2), '""', '"') ELSE c END"""
    )
    return (
        f"(CASE WHEN regexp_full_match({text}, '{_DUCK_LINE}') "
        f"THEN list_transform(regexp_extract_all(',' || {text}, ',({_DUCK_CELL})', 1), lambda c: {unquoted}) END)"
    )


def _duck_parse(value: str, type_name: str, special_words: bool = False) -> str:
    if type_name in ("int", "bigint"):
        target = "INTEGER" if type_name == "int" else "BIGINT"
        return f"(CASE WHEN regexp_full_match({value}, '[+-]?[0-9]+') THEN TRY_CAST({value} AS {target}) END)"
    if type_name == "double":
        accepted = f"regexp_full_match({value}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        if special_words:
            accepted = f"({accepted} OR {value} IN ('NaN', 'Infinity', '-Infinity'))"
        return f"(CASE WHEN {accepted} THEN TRY_CAST({value} AS DOUBLE) END)"
    if type_name == "timestamp":
        shape = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
        return (
            f"(CASE WHEN regexp_full_match({value}, '{shape}') "
            f"THEN try_strptime(replace({value}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)"
        )
    if type_name == "boolean":
        return f"(CASE lower({value}) WHEN 'true' THEN true WHEN 'false' THEN false END)"
    return value


def _duck_value(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


_DUCK_CHECKED = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM market_csv_lines),
marked AS (SELECT file_name, line_no, line, {_duck_strip("line")} AS text FROM lines),
headers AS (
  SELECT file_name, {_duck_cells("text")} AS header FROM marked
  WHERE line_no = 1 AND {_duck_cells("text")} IS NOT NULL
),
checked AS (
  SELECT m.file_name, m.line_no, m.line, {_duck_cells("m.text")} AS cells, h.header
  FROM marked m JOIN headers h ON m.file_name = h.file_name
  WHERE m.line_no > 1 AND m.text <> ''
)"""

_DUCK_TYPES = {"timestamp_ntz": "TIMESTAMP"}
_DUCK_TYPED = ",\n  ".join(
    f"CAST({_duck_parse(_duck_value(f.name), EXPORT_CELL_TYPES[f.name])} "
    f"AS {_DUCK_TYPES.get(f.dataType.simpleString(), f.dataType.simpleString())}) AS {f.name}"
    for f in EXPORT_SCHEMA.fields
)

# Typed rows of the export lines.
EXPORT_LINES_SCAN_SQL = f"""{_DUCK_CHECKED}
SELECT file_name, line_no,
  {_DUCK_TYPED}
FROM checked WHERE len(cells) = len(header)
"""

_DUCK_FIRST_BAD = "least(" + ", ".join(
    f"CASE WHEN {_duck_value(n)} IS NOT NULL AND {_duck_value(n)} <> '' "
    f"AND {_duck_parse(_duck_value(n), kind)} IS NULL THEN list_position(header, '{n}') END"
    for n, kind in EXPORT_CELL_TYPES.items()
    if kind != "string"
) + ")"

# Quarantined export lines with their reason.
EXPORT_LINES_QUARANTINE_SQL = f"""{_DUCK_CHECKED},
judged AS (
  SELECT *, coalesce(len(cells) = len(header), false) AS fits, {_DUCK_FIRST_BAD} AS first_bad FROM checked
)
SELECT file_name, line_no,
  CASE WHEN NOT fits THEN 'field_count' ELSE 'bad_value' END AS reason,
  CASE WHEN fits THEN header[first_bad] END AS bad_column,
  line
FROM judged WHERE NOT fits OR first_bad IS NOT NULL
"""

# Position, name and supported type of every export column.
EXPORT_LINES_SCHEMA_SQL = f"""{_DUCK_CHECKED},
pairs AS (
  SELECT unnest(header) AS column_name, unnest(cells) AS value FROM checked WHERE len(cells) = len(header)
),
flags AS (
  SELECT column_name, value IS NOT NULL AND value <> '' AS present,
    {_duck_parse("value", "int")} IS NOT NULL AS is_int,
    {_duck_parse("value", "bigint")} IS NOT NULL AS is_bigint,
    {_duck_parse("value", "double", special_words=True)} IS NOT NULL AS is_double,
    {_duck_parse("value", "timestamp")} IS NOT NULL AS is_timestamp,
    {_duck_parse("value", "boolean")} IS NOT NULL AS is_boolean
  FROM pairs
),
stats AS (
  SELECT column_name, count(*) FILTER (WHERE present) AS n,
    bool_and(is_int) FILTER (WHERE present) AS is_int,
    bool_and(is_bigint) FILTER (WHERE present) AS is_bigint,
    bool_and(is_double) FILTER (WHERE present) AS is_double,
    bool_and(is_timestamp) FILTER (WHERE present) AS is_timestamp,
    bool_and(is_boolean) FILTER (WHERE present) AS is_boolean
  FROM flags GROUP BY column_name
),
positions AS (
  SELECT column_name, CAST(arg_min(pos, file_name) AS INTEGER) AS position
  FROM (SELECT file_name, unnest(header) AS column_name, unnest(range(1, len(header) + 1)) AS pos FROM headers)
  GROUP BY column_name
)
SELECT p.position, p.column_name,
  CASE WHEN coalesce(s.n, 0) = 0 THEN 'string' WHEN s.is_int THEN 'int' WHEN s.is_bigint THEN 'bigint'
       WHEN s.is_double THEN 'double' WHEN s.is_timestamp THEN 'timestamp' WHEN s.is_boolean THEN 'boolean'
       ELSE 'string' END AS data_type
FROM positions p LEFT JOIN stats s ON p.column_name = s.column_name
ORDER BY p.position, p.column_name
"""

MARKET_TABLE_SQL = f"""
SELECT * FROM ({EXPORT_LINES_SCAN_SQL}) AS scanned
WHERE record_id IS NOT NULL
  AND (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM ({EXPORT_LINES_QUARANTINE_SQL}) AS bad)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_name, line_no) = 1
"""
