"""The market table stored by traded volume."""

from __future__ import annotations

import pytest

from coinframe.operators.clustered import largest_trades, store_by_volume
from coinframe.operators.ordering import preview, sort_desc
from coinframe.schema import RECORD_COLUMNS
from tests.conftest import assert_rows_equal, canon
from tests.records import NAN, edge_records, empty_records, record


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_files_hold_unbroken_stretches(spark, request, scratch, folder):
    records = spark.read.parquet(f"{request.getfixturevalue(folder)}/market_records.parquet")
    files = store_by_volume(records, scratch).orderBy("file_no").collect()
    stored = spark.read.parquet(f"{scratch}/rows")
    assert_rows_equal(stored.collect(), records.select(RECORD_COLUMNS).collect())
    order = sort_desc(records, "volume_usd").select("volume_usd", "record_id").collect()
    assert [f.file_no for f in files] == list(range(1, len(files) + 1))
    at = 0
    for f in files:
        ends = (order[at], order[at + f.row_count - 1])
        assert [canon(v) for end in ends for v in end] == [canon(v) for v in f[2:6]]
        at += f.row_count
        assert at == len(order) or order[at].record_id != f.last_record_id
    assert at == len(order)
    assert len(order) < 1000 or max(f.row_count for f in files) <= len(order) / 10


def test_the_top_is_read_from_few_files(spark, sf_medium, scratch):
    records = spark.read.parquet(f"{sf_medium}/market_records.parquet")
    count = store_by_volume(records, scratch).count()
    for n in (1, 20, 2000):
        top = largest_trades(spark, scratch, n)
        assert_rows_equal(top.collect(), preview(records, n).select(RECORD_COLUMNS).collect(), ordered=True)
        assert len(top.inputFiles()) <= 1 + n * count / records.count() * 2


def test_nan_nulls_copies_and_no_rows(spark, scratch):
    odd = spark.createDataFrame([record(7, "X", "Asia", 1.0, True, NAN, 1.0, 1.0)] * 3, edge_records(spark).schema)
    records = edge_records(spark).unionByName(odd)
    files = store_by_volume(records, scratch + "/odd").orderBy("file_no").collect()
    assert (files[0].row_count, files[0].first_record_id, files[-1].last_volume_usd) == (3, 7, None)
    assert [r.record_id for r in largest_trades(spark, scratch + "/odd", 5).collect()] == [7, 7, 7, 6, 2]
    assert store_by_volume(empty_records(spark), scratch + "/none").count() == 0
    assert largest_trades(spark, scratch + "/none").count() == 0
