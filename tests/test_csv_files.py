"""Writing result tables as CSV files and reading them back."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import types as T

from coinframe.operators import aggregates
from coinframe.sources.csv_files import read_csv, write_csv
from tests.conftest import assert_rows_equal
from tests.records import edge_records

SCHEMA = T.StructType(
    [
        T.StructField("s", T.StringType()),
        T.StructField("d", T.DoubleType()),
        T.StructField("t", T.TimestampNTZType()),
        T.StructField("b", T.BooleanType()),
    ]
)
TEXTS = [
    " lead",
    "trail ",
    "\ttab",
    "nb sp",
    "zw​sp",
    "Lumère",
    'q"uo"te',
    "com,ma",
    "",
    None,
    "x" * 3000,
    'back\\slash"q',
    "cr\rlf\n",
    "NaN",
    "  ",
    "\x00",
    "\x00\x00",
    "\x00a",
    " \x00",
]
DOUBLES = [1.1, math.nan, -0.0, 1e-7, None, 123456789.123, math.inf, 0.1 + 0.2, 5e300, -1.5, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0]


def as_bits(row):
    """Row with doubles as their exact text, so NaN and -0.0 compare."""
    return tuple(repr(v) if isinstance(v, float) else v for v in row)


def local(path: str) -> str:
    return urlparse(path).path


def test_round_trip_is_lossless(spark, scratch):
    rows = [(s, d, datetime(2025, 3, 4, 5, 6, 7, 123456 + i), [True, False, None][i % 3]) for i, (s, d) in enumerate(zip(TEXTS, DOUBLES))]
    df = spark.createDataFrame(rows, SCHEMA)
    path = f"{scratch}/round"
    write_csv(df, path, header=True)
    back = [tuple(r) for r in read_csv(spark, path, SCHEMA, header=True).collect()]
    assert len(back) == len(rows)
    assert sorted(map(as_bits, back), key=repr) == sorted(map(as_bits, rows), key=repr)


def test_single_file_keeps_order_and_header(spark, scratch):
    result = aggregates.avg_price(edge_records(spark))
    path = f"{scratch}/single"
    write_csv(result, path, single_file=True, header=True)
    files = glob.glob(os.path.join(local(path), "part-*"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as handle:
        text = handle.read().splitlines()
    assert text[0] == "crypto_type,avg_price_usd"
    assert text[1:] == ["Bitcoin,15.25", ",5.0", "Solana,0.13"]
    back = read_csv(spark, path, aggregates.avg_price_schema(), header=True).collect()
    assert [tuple(r) for r in back] == [("Bitcoin", 15.25), (None, 5.0), ("Solana", 0.13)]


def test_parts_have_no_header(spark, scratch):
    result = aggregates.avg_price(edge_records(spark), digits=None, skip_nulls=False, sort=False).repartition(3)
    path = f"{scratch}/parts"
    write_csv(result, path, single_file=False, header=False)
    for name in glob.glob(os.path.join(local(path), "part-*")):
        with open(name, encoding="utf-8") as handle:
            assert "crypto_type" not in handle.read()
    back = read_csv(spark, path, aggregates.avg_price_schema(), header=False).collect()
    assert_rows_equal([tuple(r) for r in back], [("Bitcoin", 15.25), (None, 5.0), ("Solana", 0.125), ("Cardano", None)])


def test_overwrite_spares_siblings(spark, scratch):
    df = aggregates.row_count(edge_records(spark))
    write_csv(df, f"{scratch}/keep", single_file=True)
    write_csv(df, f"{scratch}/target", single_file=True)
    write_csv(df, f"{scratch}/target", single_file=True)
    assert os.path.exists(os.path.join(local(scratch), "keep"))
    assert len(glob.glob(os.path.join(local(scratch), "target", "part-*"))) == 1


def test_read_without_schema_infers_types(spark, scratch):
    df = spark.createDataFrame([("a", 1.5, 3, True)], "s string, d double, i int, b boolean")
    write_csv(df, f"{scratch}/infer", single_file=True)
    back = read_csv(spark, f"{scratch}/infer")
    assert dict(back.dtypes) == {"s": "string", "d": "double", "i": "int", "b": "boolean"}
    assert [tuple(r) for r in back.collect()] == [("a", 1.5, 3, True)]
