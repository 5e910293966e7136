"""Row operators, joins, ordering, partition layout and cache scope."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from coinframe.operators import filters, joins, layout, measures, ordering
from coinframe.plans import checklist, generate, jobs
from coinframe.schema import RECORD_SCHEMA
from coinframe.sources.tables import read_table
from tests.conftest import assert_rows_equal, duck, plan_text
from tests.records import NAN, edge_records, record


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_drop_nulls_keeps_nan_and_pushes_filter(spark, sf_small):
    data = [record(1, "A", "B", NAN, True, 1.0, 1.0, 1.0), record(2, "A", "B", None, True, 1.0, 1.0, 1.0)]
    kept = rows(filters.drop_nulls(spark.createDataFrame(data, RECORD_SCHEMA)))
    assert len(kept) == 1 and math.isnan(kept[0][5])
    plan = plan_text(jobs.filter_not_null(spark, sf_small))
    assert "PushedFilters: [IsNotNull(price_usd)]" in plan


def test_where_flag_skips_null(spark):
    assert [r[0] for r in rows(filters.where_flag(edge_records(spark), "is_anomaly", True))] == [1, 3, 6]
    assert [r[0] for r in rows(filters.where_flag(edge_records(spark), "is_anomaly", False))] == [2, 5]


def test_enrich_exact_names_and_unknowns(spark):
    dim = spark.createDataFrame(
        [("Veldex", 2012, "North Isles", True), ("Corex", None, "Amberlund, Lowen", None)],
        "exchange string, founded_year int, hq string, regulated boolean",
    )
    data = [
        record(1, "A", "B", 1.0, True, 1.0, 1.0, 1.0, exchange="Veldex"),
        record(2, "A", "B", 1.0, True, 1.0, 1.0, 1.0, exchange="veldex"),
        record(3, "A", "B", 1.0, True, 1.0, 1.0, 1.0, exchange="Veldex "),
        record(4, "A", "B", 1.0, True, 1.0, 1.0, 1.0, exchange=None),
        record(5, "A", "B", 1.0, True, 1.0, 1.0, 1.0, exchange="Corex"),
        record(5, "A", "B", 1.0, True, 1.0, 1.0, 1.0, exchange="Corex"),
    ]
    got = joins.enrich(spark.createDataFrame(data, RECORD_SCHEMA), dim).select(
        "record_id", "exchange", "founded_year", "hq", "regulated"
    )
    assert_rows_equal(
        rows(got),
        [
            (1, "Veldex", 2012, "North Isles", True),
            (2, "veldex", None, None, None),
            (3, "Veldex ", None, None, None),
            (4, None, None, None, None),
            (5, "Corex", None, "Amberlund, Lowen", None),
            (5, "Corex", None, "Amberlund, Lowen", None),
        ],
    )


def test_enrich_broadcasts_small_dimension_only(spark, sf_small):
    assert "BroadcastHashJoin" in plan_text(jobs.enrich_exchange(spark, sf_small))
    records = read_table(spark, sf_small, "market_records")
    dim = read_table(spark, sf_small, "exchange_profiles")
    big = joins.enrich(records, dim, max_broadcast_rows=10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in plan_text(big)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sort_desc_total_order(spark):
    data = [
        record(3, "A", "B", 5.0, True, 1.0, 1.0, 1.0),
        record(1, "A", "B", 5.0, True, 1.0, 1.0, 1.0),
        record(2, "A", "B", None, True, 1.0, 1.0, 1.0),
        record(4, "A", "B", NAN, True, 1.0, 1.0, 1.0),
        record(5, "A", "B", 7.0, True, 1.0, 1.0, 1.0),
    ]
    got = [r.record_id for r in ordering.sort_desc(spark.createDataFrame(data, RECORD_SCHEMA)).collect()]
    assert got == [4, 5, 1, 3, 2]


def test_preview_is_top_k(spark, sf_small):
    df = jobs.preview_top(spark, sf_small)
    assert "TakeOrderedAndProject" in plan_text(df)
    got = rows(df)
    expected = duck(sf_small).execute(ordering.PREVIEW_TOP_SQL).fetchall()
    assert_rows_equal(got, expected, ordered=True)


def test_sort_desc_matches_duckdb(spark, odd_dir):
    got = rows(jobs.sort_desc(spark, odd_dir))
    assert_rows_equal(got, duck(odd_dir).execute(ordering.SORT_DESC_SQL).fetchall(), ordered=True)


def test_round_measures(spark, odd_dir):
    data = [record(1, "A", "B", 0.25, True, -0.25, 1.0, 1.0), record(2, "A", "B", NAN, True, None, 1.0, 1.0)]
    got = rows(measures.round_measures(spark.createDataFrame(data, RECORD_SCHEMA), digits=1))
    assert got[0] == (1, 0.3, -0.3)
    assert math.isnan(got[1][1]) and got[1][2] is None
    expected = duck(odd_dir).execute(measures.ROUND_MEASURES_SQL).fetchall()
    assert_rows_equal(rows(jobs.round_measures(spark, odd_dir)), expected)


def test_rebalance_even_under_skew(spark):
    skewed = spark.range(40_000).select(F.when(F.col("id") < 30_000, 0).otherwise(F.col("id")).alias("key"))
    spread, count = layout.rebalance(skewed.repartition(1), 4)
    assert count == 4
    sizes = [r[1] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 4
    assert spread.count() == 40_000


def test_rebalance_moves_rows_packed(spark):
    records = generate.synthetic_columns(generate.record_ids(spark, 40_000, 2))
    spread, _ = layout.rebalance(records, 4)
    assert len(spread.collect()) == 40_000
    size, unit = re.search(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", plan_text(spread)).groups()
    moved = float(size) * {"B": 1, "KiB": 2**10, "MiB": 2**20}[unit]
    assert moved / 40_000 < 45  # single rows take over 100 bytes each


def test_rebalance_keeps_values_of_all_types(spark):
    values = spark.sql(
        """SELECT * FROM VALUES
        (1Y, 2S, 3, 4L, 1.5F, double('NaN'), 1.23BD, 'é', X'00FF', true, date'1500-01-01', timestamp'1900-01-01 00:00:01.000001', timestamp_ntz'2025-01-01 00:00:00.000001'),
        (1Y, 2S, 3, 4L, 1.5F, double('NaN'), 1.23BD, 'é', X'00FF', true, date'1500-01-01', timestamp'1900-01-01 00:00:01.000001', timestamp_ntz'2025-01-01 00:00:00.000001'),
        (null, null, null, null, null, -0.0D, null, '', X'', null, null, null, null)
        AS t(a, b, c, d, e, f, g, h, i, j, k, l, `m.n`)"""
    )
    nested = values.select(F.create_map("h", "a").alias("m"), F.array("c").alias("n"))
    twice_named = values.select("a", F.col("b").alias("a"))
    for given in (values, values.limit(0), nested, twice_named):
        spread, _ = layout.rebalance(given, 4)
        assert spread.schema == given.schema
        assert sorted(map(repr, spread.collect())) == sorted(map(repr, given.collect()))


def test_rebalance_even_from_many_short_tasks(spark, monkeypatch):
    spread, _ = layout.rebalance(spark.range(0, 200, 1, 40), 4)
    sizes = [r[1] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sizes == [50] * 4
    monkeypatch.setattr(layout, "HELD_BYTES", 1)  # every batch is packed by itself
    spread, _ = layout.rebalance(spark.range(0, 20_001, 1, 1), 4)
    sizes = [r[1] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sorted(sizes) == [5000, 5000, 5000, 5001]


def test_cache_scope_fills_serves_and_releases(spark, sf_small):
    records = read_table(spark, sf_small, "market_records")
    with layout.cached(records) as table:
        assert table.is_cached
        assert "InMemoryTableScan" in plan_text(table.groupBy("region").count())
    assert not records.is_cached
    with pytest.raises(RuntimeError):
        with layout.cached(records):
            raise RuntimeError("body failed")
    assert not records.is_cached


@pytest.mark.parametrize("job,sql", [(jobs.repartition_even, "SELECT * FROM market_records"), (jobs.cache_materialize, "SELECT * FROM market_records"), (jobs.filter_flag, filters.FILTER_FLAG_SQL), (jobs.enrich_exchange, joins.ENRICH_EXCHANGE_SQL)], ids=["repartition", "cache", "flag", "enrich"])
def test_row_jobs_match_duckdb(spark, odd_dir, job, sql):
    df = job(spark, odd_dir)
    try:
        assert_rows_equal(rows(df), duck(odd_dir).execute(sql).fetchall())
    finally:
        df.unpersist()


def test_checklist(spark, sf_small):
    got = {r.criterion: (r.observed, r.threshold, r.passed) for r in jobs.dataset_checklist(spark, sf_small).collect()}
    n = read_table(spark, sf_small, "market_records").count()
    assert got == {
        "rows": (n, 100_000, n >= 100_000),
        "columns": (11, 6, True),
        "data_types": (5, 3, True),
        "categorical_columns": (3, 1, True),
    }
    assert_rows_equal(
        rows(jobs.dataset_checklist(spark, sf_small)), duck(sf_small).execute(checklist.DATASET_CHECKLIST_SQL).fetchall()
    )


def test_unknown_exchanges(spark, odd_dir):
    dim = spark.createDataFrame([("Veldex", 2012, "North Isles", True)], "exchange string, founded_year int, hq string, regulated boolean")
    data = [
        record(1, "A", "B", 1.0, True, 1.0, 1.0, 1.0, exchange="Veldex"),
        record(2, "A", "B", 1.0, True, 1.0, 1.0, 1.0, exchange="veldex"),
        record(3, "A", "B", 1.0, True, 1.0, 1.0, 1.0, exchange="veldex"),
        record(4, "A", "B", 1.0, True, 1.0, 1.0, 1.0, exchange=None),
    ]
    got = rows(joins.unmatched_keys(spark.createDataFrame(data, RECORD_SCHEMA), dim))
    assert got == [("veldex", 2), (None, 1)]
    expected = duck(odd_dir).execute(joins.UNKNOWN_EXCHANGES_SQL).fetchall()
    assert_rows_equal(rows(jobs.unknown_exchanges(spark, odd_dir)), expected, ordered=True)


def test_spread_small_input_only_when_needed(spark):
    small = spark.range(1000).coalesce(1)
    spread = layout.spread_small_input(small)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r[0] for r in spread.collect()) == list(range(1000))
    wide = spark.range(1000).repartition(spark.sparkContext.defaultParallelism)
    assert layout.spread_small_input(wide) is wide


def test_broadcast_only_after_size_check(spark):
    dim = spark.range(50).withColumnRenamed("id", "k")
    fact = spark.range(1000).select((F.col("id") % 60).alias("k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_text(fact.join(joins.broadcast_if_small(dim, 100), "k"))
        assert "SortMergeJoin" in plan_text(fact.join(joins.broadcast_if_small(dim, 10), "k"))
        assert "BroadcastHashJoin" in plan_text(fact.join(joins.broadcast_if_small(dim, 100, known_rows=50), "k"))
        # 50 rows of 1,000 characters, as text and within an array.
        for long in (F.repeat(F.lit("x"), 1000), F.array(F.repeat(F.lit("x"), 1000), F.lit(None))):
            wide = dim.withColumn("long", long)
            assert "BroadcastHashJoin" in plan_text(fact.join(joins.broadcast_if_small(wide, 100, max_bytes=60_000), "k"))
            assert "SortMergeJoin" in plan_text(fact.join(joins.broadcast_if_small(wide, 100, max_bytes=40_000), "k"))
        assert "BroadcastHashJoin" in plan_text(fact.join(joins.broadcast_if_small(dim.where("k < 0"), 100), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_checklist_counts_types_by_family_on_empty_input(spark):
    df = spark.createDataFrame(
        [], "a bigint, b int, c double, d boolean, e string, f date, g timestamp, h timestamp_ntz, i string"
    )
    got = {r.criterion: (r.observed, r.passed) for r in checklist.dataset_checklist(df).collect()}
    assert got == {
        "rows": (0, False),
        "columns": (9, True),
        "data_types": (7, True),
        "categorical_columns": (2, True),
    }


def test_sort_range_partitions_on_the_whole_key(spark, sf_small):
    plan = plan_text(jobs.sort_desc(spark, sf_small))
    assert re.search(r"rangepartitioning\(price_usd#\d+ DESC NULLS LAST, record_id#\d+L ASC NULLS LAST", plan)
