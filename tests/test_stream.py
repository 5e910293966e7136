"""The streaming report across batches, restarts and re-sent files."""

from __future__ import annotations

from pyspark.sql import functions as F

from coinframe.plans import report
from coinframe.sources.export_lines import scan_export_lines
from coinframe.sources.tables import MARKET_CSV_LINES, read_table
from coinframe.streaming.report_stream import ReportStream
from tests.conftest import assert_rows_equal


def land(lines, folder):
    lines.repartition("file_name").write.mode("append").parquet(folder)


def test_stream_survives_restart_and_takes_each_file_once(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, MARKET_CSV_LINES)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    assert len(names) >= 2
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    first = F.col("file_name") == F.lit(names[0])

    land(lines.where(first), landing)
    ReportStream(spark, landing, state, max_files_per_trigger=1).run_available()
    after_first = {(r.analysis, r.metric, r.group_key): r.value for r in ReportStream(spark, landing, state).report().collect()}
    only_first = report.market_report(scan_export_lines(lines.where(first)))
    assert_rows_equal([tuple(r) for r in only_first.collect()], [(a, g, m, v) for (a, m, g), v in after_first.items()])

    # The remaining files arrive, and the first file arrives a second time
    # under its own name: it must not count twice.
    land(lines.where(~first), landing)
    land(lines.where(first), landing)
    restarted = ReportStream(spark, landing, state, max_files_per_trigger=1)
    restarted.run_available()
    expected = report.market_report(scan_export_lines(lines))
    assert_rows_equal([tuple(r) for r in restarted.report().collect()], [tuple(r) for r in expected.collect()])

    # Running again with nothing new changes nothing.
    restarted.run_available()
    assert_rows_equal([tuple(r) for r in restarted.report().collect()], [tuple(r) for r in expected.collect()])


def test_resent_copy_under_new_name_counts_again(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, MARKET_CSV_LINES)
    name = lines.select(F.min("file_name")).first()[0]
    one = lines.where(F.col("file_name") == F.lit(name))
    copy = one.withColumn("file_name", F.concat(F.col("file_name"), F.lit(" (1).csv")))
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    land(one, landing)
    land(copy, landing)
    stream = ReportStream(spark, landing, state)
    stream.run_available()
    rows = {(r.analysis, r.metric): r.value for r in stream.report().where(F.col("group_key").isNull()).collect()}
    single = scan_export_lines(one).count()
    assert rows[("row_count", "row_count")] == 2 * single


def test_report_of_empty_state(spark, scratch):
    stream = ReportStream(spark, f"{scratch}/landing", f"{scratch}/state")
    got = {(r.analysis, r.metric): r.value for r in stream.report().collect()}
    assert got[("row_count", "row_count")] == 0.0


def test_compaction_keeps_the_report(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, MARKET_CSV_LINES)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    land(lines.where(F.col("file_name") == F.lit(names[0])), landing)
    stream = ReportStream(spark, landing, state, max_files_per_trigger=1)
    stream.run_available()
    assert stream.compact() == 0
    land(lines.where(F.col("file_name") != F.lit(names[0])), landing)
    stream.run_available()
    expected = [tuple(r) for r in report.market_report(scan_export_lines(lines)).collect()]
    assert_rows_equal([tuple(r) for r in stream.report().collect()], expected)
    last = stream.compact()
    assert last is not None and last > 0
    assert_rows_equal([tuple(r) for r in stream.report().collect()], expected)
    assert stream.compact() == last


def test_scheduled_compaction(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, MARKET_CSV_LINES)
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    land(lines, landing)
    stream = ReportStream(spark, landing, state, max_files_per_trigger=1, compact_every=1)
    stream.run_available()
    assert stream._latest_snapshot() is not None
    expected = [tuple(r) for r in report.market_report(scan_export_lines(lines)).collect()]
    assert_rows_equal([tuple(r) for r in stream.report().collect()], expected)


def test_continuous_query_picks_up_new_files(spark, sf_small, scratch):
    lines = read_table(spark, sf_small, MARKET_CSV_LINES)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    land(lines.where(F.col("file_name") == F.lit(names[0])), landing)
    stream = ReportStream(spark, landing, state)
    query = stream.start(every="1 second")
    try:
        query.processAllAvailable()
        land(lines.where(F.col("file_name") != F.lit(names[0])), landing)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [tuple(r) for r in report.market_report(scan_export_lines(lines)).collect()]
    assert_rows_equal([tuple(r) for r in stream.report().collect()], expected)


def test_history_and_progress_across_restarts_and_replays(spark, sf_medium, scratch):
    lines = read_table(spark, sf_medium, MARKET_CSV_LINES)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    # Made-up files: one holds only its header, one is empty but for a blank line.
    odd = spark.createDataFrame([("header only.csv", 1, "record_id,region"), ("blank.csv", 2, "")], "file_name string, line_no long, line string")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    deliveries = [lines.where(F.col("file_name").isin(names[:2])), odd, lines.where(F.col("file_name").isin(names[1:]))]
    taken = [set(names[:2]), {"header only.csv", "blank.csv"}, set(names[2:])]
    for delivery in deliveries:
        land(delivery.coalesce(1), landing)
        stream = ReportStream(spark, landing, state, keep_history=True)
        stream.run_available()
    # The last delivery comes again as a whole and brings nothing new.
    land(deliveries[2].coalesce(1), landing)
    stream.run_available()

    def expected_reports(batches):
        for number, batch in enumerate(batches):
            so_far = set().union(*taken[: number + 1])
            rows = report.market_report(scan_export_lines(lines.where(F.col("file_name").isin(list(so_far))))).collect()
            yield from ((batch, len(so_far), *row) for row in rows)

    history = [tuple(r) for r in stream.history().collect()]
    batches = sorted({row[0] for row in history})
    progress = {r.file_name: r for r in stream.progress().collect()}
    assert [{name for name, r in progress.items() if r.batch_id == batch} for batch in batches] == taken
    assert_rows_equal(history, list(expected_reports(batches)))
    counts = {r.file_name: r["count"] for r in scan_export_lines(lines).groupBy("file_name").count().collect()}
    assert {name: r.row_count for name, r in progress.items()} == {**counts, "header only.csv": 0, "blank.csv": 0}
    for batch in batches:
        rows = [r for r in progress.values() if r.batch_id == batch]
        assert {(r.batch_files, r.batch_rows) for r in rows} == {(len(rows), sum(r.row_count for r in rows))}

    # A batch that runs again, as after a failure, changes neither log.
    stream.process_batch(deliveries[0], batches[0])
    stream.compact()
    stream.process_batch(deliveries[1], batches[1])
    assert_rows_equal([tuple(r) for r in stream.history().collect()], history)
    assert {r.file_name: r for r in stream.progress().collect()} == progress


def test_logs_of_empty_state(spark, scratch):
    stream = ReportStream(spark, f"{scratch}/landing", f"{scratch}/state")
    assert stream.history().collect() == stream.progress().collect() == []
