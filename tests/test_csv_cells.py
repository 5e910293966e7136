"""RFC 4180 cell splitting checked against Python's csv writer on random rows."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import types as T

from coinframe.functions import csv_cells as C

# Characters that stress quoting: delimiter, quote, white space of several
# kinds, an invisible space and an accented letter.
ALPHABET = list('ab,"  \t ​é1.') + ["xyz"]


def random_rows(seed: int, count: int) -> list[list[str]]:
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        width = rng.randint(1, 15)
        rows.append(["".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 12))) for _ in range(width)])
    return rows


def encode(row: list[str], quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
    return buffer.getvalue()


def test_split_matches_python_writer(spark):
    rows = random_rows(7, 400)
    lines = [(i, encode(row, q)) for i, row in enumerate(rows) for q in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)]
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("line", T.StringType())])
    df = spark.createDataFrame(lines, schema).selectExpr(
        "i", "line", f"transform({C.line_cells('line')}, c -> {C.cell_value('c')}) AS cells"
    )
    for i, line, cells in df.collect():
        assert cells == rows[i], (line, cells, rows[i])


def test_open_quote_and_stray_quote_are_malformed(spark):
    bad = ['a,"b', 'a,b"c', '"a"b,c', '"', 'a,""b""']
    df = spark.createDataFrame([(b,) for b in bad], "line string").selectExpr(
        "line", f"{C.is_well_formed('line')} AS ok", f"{C.line_cells('line')} AS cells"
    )
    for line, ok, cells in df.collect():
        assert ok is False and cells is None, line
