"""Runnable jobs over a folder of market tables.

Each job takes a ``SparkSession`` and the folder that holds the Parquet
tables ``market_records``, ``market_csv_lines`` and ``exchange_profiles``,
and returns a DataFrame. Jobs that write files put them in a fresh folder
under the session's shared folder (``spark.checkpoint.dir``) and return the
rows read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.operators import aggregates, candles, filters, layout, measures, ordering
from coinframe.operators import clustered, joins, name_matching, outliers, returns
from coinframe.operators.joins import enrich
from coinframe.plans import checklist, generate, report
from coinframe.schema import EXPORT_COLUMNS, EXPORT_SCHEMA, RECORD_COLUMNS
from coinframe.sources import csv_files, export_lines, type_evidence
from coinframe.sources.export_files import read_export_lines, read_stored_lines, store_files
from coinframe.sources.market_table import MarketTable, audit_load
from coinframe.sources.tables import EXCHANGE_PROFILES, MARKET_CSV_LINES, MARKET_EXPORT_FILES, MARKET_RECORDS, read_table
from coinframe.sources.workspace import fresh_dir, materialize
from coinframe.streaming.report_stream import ReportStream

_log = logging.getLogger(__name__)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MARKET_RECORDS)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MARKET_CSV_LINES)


def _exchanges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, EXCHANGE_PROFILES)


# Analyses of the report, one at a time.


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of market records read."""
    return aggregates.row_count(_records(spark, base_dir))


def avg_price_by_crypto(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean non-null price per coin, rounded to cents, largest first."""
    return aggregates.avg_price(_records(spark, base_dir))


def avg_price_by_crypto_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price per coin, unrounded and unordered, all-null coins kept."""
    return aggregates.avg_price(_records(spark, base_dir), digits=None, skip_nulls=False, sort=False)


def anomaly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records flagged anomalous and records flagged normal."""
    return aggregates.flag_counts(_records(spark, base_dir))


def region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per region, largest first."""
    return aggregates.group_counts(_records(spark, base_dir))


def region_counts_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per region, unordered, count column named ``count``."""
    return aggregates.group_counts(_records(spark, base_dir), name="count", sort=False)


def energy_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean energy, mean fee and total fees, rounded to cents."""
    return aggregates.energy_fees(_records(spark, base_dir))


def energy_fees_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean energy, mean fee and total fees, unrounded."""
    return aggregates.energy_fees(_records(spark, base_dir), digits=None)


def volume_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, minimum and maximum traded volume, rounded to cents."""
    return aggregates.volume_stats(_records(spark, base_dir))


def volume_stats_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, minimum and maximum traded volume, unrounded."""
    return aggregates.volume_stats(_records(spark, base_dir), digits=None)


# Row-level operators.


def filter_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose price is present."""
    return filters.drop_nulls(_records(spark, base_dir), "price_usd")


def filter_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records flagged anomalous."""
    return filters.where_flag(_records(spark, base_dir), "is_anomaly", True)


def enrich_exchange(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's exchange attributes from the exchange dimension."""
    enriched = enrich(_records(spark, base_dir).select("record_id", "exchange"), _exchanges(spark, base_dir))
    return enriched.select("record_id", "exchange", "founded_year", "hq", "regulated")


def unknown_exchanges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per exchange name missing from the exchange dimension."""
    return joins.unmatched_keys(_records(spark, base_dir), _exchanges(spark, base_dir), "exchange")


def exchange_name_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The likely profile of each exchange name that the dimension lacks."""
    return name_matching.suggest_exchanges(_records(spark, base_dir), _exchanges(spark, base_dir))


def sort_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records by price, highest first, ties by record id."""
    return ordering.sort_desc(_records(spark, base_dir), "price_usd", ("record_id",))


def preview_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 records with the largest traded volume."""
    return ordering.preview(_records(spark, base_dir), 20, "volume_usd", ("record_id",))


def market_table_clustered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The files of the market table stored by traded volume; the 20 largest
    trades, read from the first of them, are written beside it."""
    path = fresh_dir(spark, "market_table_clustered")
    files = clustered.store_by_volume(_records(spark, base_dir), path)
    clustered.largest_trades(spark, path).write.parquet(f"{path}/largest_trades")
    return files.drop("stored_as")


def round_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and volume of every record rounded to one decimal place."""
    return measures.round_measures(_records(spark, base_dir), ("price_usd", "volume_usd"), 1)


def repartition_even(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records spread round-robin over four partitions, rows unchanged; the
    partition count is logged."""
    spread, count = layout.rebalance(_records(spark, base_dir), 4)
    _log.info("records spread over %d partitions", count)
    return spread


def cache_materialize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records held in cluster memory while they are written for later jobs.

    The cache is filled before it is read and released before this returns;
    the result is read from the shared folder.
    """
    with layout.cached(_records(spark, base_dir).select(*RECORD_COLUMNS)) as table:
        return materialize(table, fresh_dir(spark, "cache_materialize"))


def dataset_checklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """The market table against the dataset checklist."""
    return checklist.dataset_checklist(_records(spark, base_dir))


# Export files: reading, checking and writing CSV.


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the export files, cells bound by header name."""
    return export_lines.scan_export_lines(_lines(spark, base_dir))


def _file_lines(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Lines of the table of whole export files, which are first stored in ``folder``."""
    if not store_files(read_table(spark, base_dir, MARKET_EXPORT_FILES), folder):
        return _lines(spark, base_dir).limit(0)
    return read_stored_lines(spark, folder)


def csv_files_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of export files that are read from storage.

    The table holds each file as one text; they are first stored as files."""
    return export_lines.scan_export_lines(_file_lines(spark, base_dir, fresh_dir(spark, "csv_files_scan")), dedupe=False)


def csv_infer_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export column's position, name and supported type."""
    return export_lines.infer_export_schema(_lines(spark, base_dir))


def csv_scan_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export rows with column types inferred from the data."""
    return export_lines.scan_export_lines_inferred(_lines(spark, base_dir))


def market_csv_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined export lines with their reason; valid rows are written
    beside them as a typed table."""
    checked = export_lines.validate_export_lines(_lines(spark, base_dir), fresh_dir(spark, "market_csv_validate"))
    return checked.quarantined


def market_csv_validate_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed export lines that pass every check."""
    checked = export_lines.validate_export_lines(_lines(spark, base_dir), fresh_dir(spark, "market_csv_validate"))
    return checked.valid


def market_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the export files once, although files are sent twice."""
    return export_lines.load_market_table(_lines(spark, base_dir), fresh_dir(spark, "market_table_load")).valid


def _sent_again(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of the export files as first sent, and of the copies sent later."""
    copies = F.col("file_name").endswith(" (1).csv")
    return lines.where(~copies), lines.where(copies)


def market_table_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The market table after a second delivery of export files is merged into it."""
    run = fresh_dir(spark, "market_table_merge")
    first, again = _sent_again(_lines(spark, base_dir))
    table = MarketTable(spark, f"{run}/table")
    table.merge({0: first})
    table.merge({0: again, 1: _file_lines(spark, base_dir, f"{run}/files")})
    return table.records()


def csv_type_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled cells and type of every column of every export file.

    Files sent again are added to the evidence of the others, and the columns'
    types over all files are written beside it."""
    run = fresh_dir(spark, "csv_type_evidence")
    for lines in _sent_again(_lines(spark, base_dir)):
        evidence = type_evidence.add_evidence(lines, f"{run}/evidence")
    type_evidence.schema_from_evidence(evidence).write.parquet(f"{run}/schema")
    return evidence


def market_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every export file's lines by what the load made of them, with its loaded volume."""
    return audit_load(_lines(spark, base_dir), fresh_dir(spark, "market_load_audit"))


def csv_sink_single(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded mean price per coin written as one headed CSV file, read back."""
    path = fresh_dir(spark, "csv_sink_single") + "/avg_price_by_crypto"
    means = aggregates.avg_price(_records(spark, base_dir), sort=False)
    csv_files.write_csv(means, path, single_file=True, header=True, order_by=aggregates.avg_price_order())
    return csv_files.read_csv(spark, path, aggregates.avg_price_schema(), header=True)


def csv_sink_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw mean price per coin written as headerless CSV parts, read back."""
    path = fresh_dir(spark, "csv_sink_parts") + "/avg_price_by_crypto"
    raw = aggregates.avg_price(_records(spark, base_dir), digits=None, skip_nulls=False, sort=False)
    csv_files.write_csv(raw, path, single_file=False, header=False)
    return csv_files.read_csv(spark, path, aggregates.avg_price_schema(), header=False)


def csv_export_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched 14-column table exported as headed CSV files, read back."""
    path = fresh_dir(spark, "csv_export_dataset") + "/market"
    # Files are written, and read back, one task each: use every core.
    records = layout.spread_small_input(_records(spark, base_dir))
    enriched = enrich(records, _exchanges(spark, base_dir)).select(*EXPORT_COLUMNS)
    csv_files.write_csv(enriched, path, single_file=False, header=True)
    return csv_files.read_csv(spark, path, EXPORT_SCHEMA, header=True)


# Report jobs.


def market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline report over the market records, stacked."""
    run = report.run_report(_records(spark, base_dir), fresh_dir(spark, "market_report"), report.BASELINE)
    return run.results


def market_report_cached(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached report over the market records, stacked and unrounded."""
    run = report.run_report(
        _records(spark, base_dir), fresh_dir(spark, "market_report_cached"), report.CACHED, partitions=4
    )
    return run.results


def market_report_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline report over the rows of the raw export files."""
    records = export_lines.scan_export_lines(_lines(spark, base_dir))
    run = report.run_report(records, fresh_dir(spark, "market_report_from_csv"), report.BASELINE)
    return run.results


def market_report_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline report kept by a stream that takes the export files as they
    land. The lines table is landed first, each export file whole."""
    run = fresh_dir(spark, "market_report_stream")
    _lines(spark, base_dir).repartition("file_name").write.parquet(f"{run}/landing")
    stream = ReportStream(spark, f"{run}/landing", f"{run}/state")
    stream.run_available()
    return stream.report()


def _delivered_in_parts(spark: SparkSession, base_dir: str, label: str, parts: int = 3) -> ReportStream:
    """A report stream that took the export files in several deliveries, stopped
    and started anew between them. Each file is in one delivery."""
    run = fresh_dir(spark, label)
    delivery = F.pmod(F.xxhash64("file_name"), F.lit(parts))
    for part in range(parts):
        _lines(spark, base_dir).where(delivery == part).repartition("file_name").write.mode("append").parquet(f"{run}/landing")
        stream = ReportStream(spark, f"{run}/landing", f"{run}/state", keep_history=True)
        stream.run_available()
    return stream


def market_report_stream_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline report as it stood after every batch of arriving export files."""
    return _delivered_in_parts(spark, base_dir, "market_report_stream_history").history()


def market_report_stream_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export files that each batch of the streaming report took, and their rows."""
    return _delivered_in_parts(spark, base_dir, "market_report_stream_progress").progress()


def market_daily_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price and volume per coin and day."""
    return candles.daily_candles(_records(spark, base_dir))


def market_volume_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades unusually large for their coin, beside the upstream anomaly flag."""
    return outliers.volume_outliers(_records(spark, base_dir), fresh_dir(spark, "market_volume_outliers"))


def coin_return_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the daily price returns of every two coins move together."""
    return returns.return_correlation(_records(spark, base_dir))


def exchange_volume_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exchanges by traded volume and market share, with their attributes."""
    return candles.volume_ranking(_records(spark, base_dir), _exchanges(spark, base_dir))


def report_profiles_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline and cached reports compared figure by figure."""
    return report.compare_profiles(_records(spark, base_dir))


# Synthetic tables, sized by the distinct record ids of market_records.


def _generated(spark: SparkSession, base_dir: str) -> DataFrame:
    n = generate.distinct_ids(_records(spark, base_dir))
    return generate.generate_market(spark, n, generate.DEFAULT_SEED)


def gen_record_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense record ids 1 to n."""
    return generate.record_ids(spark, generate.distinct_ids(_records(spark, base_dir)))


def gen_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniform whole-minute timestamps over 2025 per synthetic record."""
    return _generated(spark, base_dir).select("record_id", "timestamp")


def gen_categoricals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniform coin, exchange, region and anomaly flag per synthetic record."""
    return _generated(spark, base_dir).select("record_id", "crypto_type", "exchange", "region", "is_anomaly")


def gen_uniform_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniform hash rate, fee and energy per synthetic record."""
    return _generated(spark, base_dir).select(
        "record_id", "hash_rate_ths", "blockchain_fees_usd", "energy_consumption_kw"
    )


def gen_price_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price within the band of each synthetic record's coin."""
    return _generated(spark, base_dir).select("record_id", "crypto_type", "price_usd")


def gen_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traded volume per synthetic record: price times a uniform factor."""
    return _generated(spark, base_dir).select("record_id", "price_usd", "volume_usd")


def gen_market_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 14-column synthetic market table."""
    return _generated(spark, base_dir)


def generate_market_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic table exported as headed CSV files, read back."""
    path = fresh_dir(spark, "generate_market_export") + "/market"
    # Synthetic timestamps are whole minutes: the export dialect keeps them exactly.
    stamps = csv_files.EXPORT_TIMESTAMPS
    csv_files.write_csv(_generated(spark, base_dir), path, single_file=False, header=True, timestamp_format=stamps)
    return csv_files.read_csv(spark, path, EXPORT_SCHEMA, header=True, timestamp_format=stamps)


def generate_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline report over a freshly generated synthetic table."""
    run = report.run_report(_generated(spark, base_dir), fresh_dir(spark, "generate_and_report"), report.BASELINE)
    return run.results


def generate_export_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline report over the files of a synthetic table's CSV export."""
    run = fresh_dir(spark, "generate_export_report")
    csv_files.write_csv(
        _generated(spark, base_dir), f"{run}/export", single_file=False, header=True,
        timestamp_format=csv_files.EXPORT_TIMESTAMPS,
    )
    records = export_lines.scan_export_lines(read_export_lines(spark, f"{run}/export"), dedupe=False)
    return report.run_report(records, f"{run}/report", report.BASELINE).results


# DuckDB statements stating the composite jobs over the table views.
MARKET_REPORT_FROM_CSV_SQL = (
    f"WITH records AS ({export_lines.EXPORT_LINES_SCAN_SQL}) {report.report_sql(True, 'records')}"
)
