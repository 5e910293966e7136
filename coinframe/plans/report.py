"""The market report: six analyses from one pass over the records.

Rather than scanning the records once per analysis, the report first
aggregates them into *cells*, one row per distinct (crypto_type, region)
pair, holding counts, sums, minimum and maximum. The six analyses are then
re-aggregations of that small table with grouping sets (per coin, per
region, and overall). Spark plans this as one scan with partial aggregation
in every task and two small shuffles, whatever the size of the input; a
coin or region holding a third of all rows is combined map-side.

Cells merge associatively, so partial cells from separate batches (as in
the streaming report) can be summed into the same report.

Output of a report is a stacked table ``(analysis, group_key, metric,
value)``; ``group_key`` is the coin or region, null for one-row analyses.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinframe.functions.rounding import duckdb_round_sql
from coinframe.operators.aggregates import avg_price_order
from coinframe.operators.layout import cached, rebalance
from coinframe.schema import ANALYSIS_COLUMNS
from coinframe.sources.csv_files import write_csv
from coinframe.sources.workspace import materialize

_log = logging.getLogger(__name__)

BASELINE = "baseline"
CACHED = "cached"
PROFILES = (BASELINE, CACHED)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType()),
        T.StructField("group_key", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)
REPORT_COLUMNS = REPORT_SCHEMA.fieldNames()

CELL_KEYS = ["crypto_type", "region"]


# Cell statistics: (column, SQL aggregate over the records, SQL merge of cells).
_CELL_STATS = [
    ("n", "count(1)", "sum(n)"),
    ("price_n", "count(price_usd)", "sum(price_n)"),
    ("price_sum", "sum(price_usd)", "sum(price_sum)"),
    ("anomalies", "count_if(is_anomaly)", "sum(anomalies)"),
    ("normal", "count_if(NOT is_anomaly)", "sum(normal)"),
    ("energy_n", "count(energy_consumption_kw)", "sum(energy_n)"),
    ("energy_sum", "sum(energy_consumption_kw)", "sum(energy_sum)"),
    ("fees_n", "count(blockchain_fees_usd)", "sum(fees_n)"),
    ("fees_sum", "sum(blockchain_fees_usd)", "sum(fees_sum)"),
    ("volume_n", "count(volume_usd)", "sum(volume_n)"),
    ("volume_sum", "sum(volume_usd)", "sum(volume_sum)"),
    ("volume_min", "min(volume_usd)", "min(volume_min)"),
    ("volume_max", "max(volume_usd)", "max(volume_max)"),
]
_COUNTS = {name for name, expr, _ in _CELL_STATS if expr.startswith("count")}


def report_cells(df: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Per (crypto_type, region) statistics the analyses are built from, or per
    any finer ``keys``.

    Columns: the two keys, ``n`` (rows), ``price_n``/``price_sum`` (non-null
    prices), ``anomalies``/``normal`` (true and false flags),
    ``energy_n``/``energy_sum``, ``fees_n``/``fees_sum``,
    ``volume_n``/``volume_sum``/``volume_min``/``volume_max``.
    Expressions are Spark SQL text: one call into the JVM per column.
    """
    return df.groupBy(*keys).agg(*[F.expr(f"{expr} AS {name}") for name, expr, _ in _CELL_STATS])


def _merged() -> list[Column]:
    """Aggregates that merge cells into coarser groups."""
    return [F.expr(f"{merge} AS {name}") for name, _, merge in _CELL_STATS]


def merge_cells(cells: DataFrame) -> DataFrame:
    """Cells with one row per (crypto_type, region), merging rows of the same
    pair (for example, cells of several batches)."""
    return cells.groupBy(*CELL_KEYS).agg(*_merged())


def _mean(total: str, count: str) -> str:
    return f"CASE WHEN {count} > 0 THEN {total} / CAST({count} AS DOUBLE) END"


def _row(analysis: str, group_key: str | None, metric: str, value: str) -> str:
    key = "CAST(NULL AS STRING)" if group_key is None else f"CAST({group_key} AS STRING)"
    return (
        f"named_struct('analysis', '{analysis}', 'group_key', {key}, "
        f"'metric', '{metric}', 'value', CAST({value} AS DOUBLE))"
    )


def _grouped(cells: DataFrame) -> DataFrame:
    """Cells merged per coin, per region and overall, in one aggregate.

    A single all-zero padding row (its own ``pad`` group) guarantees the
    overall row also for empty input, where a grouped aggregate would give
    no rows; grouping by ``pad`` keeps it out of the coin and region groups.
    ``gid`` tells the sets apart: 2 per coin, 4 per region, 7 overall.
    """
    zero = [f"CAST(NULL AS STRING) AS {k}" for k in CELL_KEYS]
    for field in cells.schema.fields:
        if field.name not in CELL_KEYS:
            value = "0" if field.name in _COUNTS else "NULL"
            zero.append(f"CAST({value} AS {field.dataType.simpleString()}) AS {field.name}")
    pad = cells.sparkSession.range(1).selectExpr(*zero, "true AS pad")
    padded = cells.selectExpr("*", "false AS pad").unionByName(pad)
    grouped = padded.groupingSets(
        [["crypto_type", "pad"], ["region", "pad"], []], "crypto_type", "region", "pad"
    ).agg(F.expr("grouping_id() AS gid"), *_merged())
    return grouped.where(f"gid = {_OVERALL} OR NOT pad")


_BY_COIN = 2
_BY_REGION = 4
_OVERALL = 7


def _stack(grouped: DataFrame, profile: str, digits: int) -> DataFrame:
    if profile not in PROFILES:
        raise ValueError(f"unknown report profile {profile!r}")
    baseline = profile == BASELINE

    def r(expr: str) -> str:
        return f"round({expr}, {digits})" if baseline else expr

    overall = [
        _row("row_count", None, "row_count", "coalesce(n, 0)"),
        _row("anomaly_counts", None, "anomalies", "coalesce(anomalies, 0)"),
        _row("anomaly_counts", None, "normal", "coalesce(normal, 0)"),
        _row("energy_fees", None, "avg_energy_kw", r(_mean("energy_sum", "energy_n"))),
        _row("energy_fees", None, "avg_fees_usd", r(_mean("fees_sum", "fees_n"))),
        _row("energy_fees", None, "total_fees_usd", r("fees_sum")),
        _row("volume_stats", None, "avg_volume", r(_mean("volume_sum", "volume_n"))),
        _row("volume_stats", None, "min_volume", r("volume_min")),
        _row("volume_stats", None, "max_volume", r("volume_max")),
    ]
    coin = _row("avg_price_by_crypto", "crypto_type", "avg_price_usd", r(_mean("price_sum", "price_n")))
    region = _row("region_counts", "region", "record_count" if baseline else "count", "n")
    if baseline:
        # The baseline drops null prices first: a coin without any has no row.
        grouped = grouped.where(f"gid != {_BY_COIN} OR price_n > 0")
    rows = (
        f"CASE WHEN gid = {_OVERALL} THEN array({', '.join(overall)}) "
        f"WHEN gid = {_BY_COIN} THEN array({coin}) ELSE array({region}) END"
    )
    return grouped.selectExpr(f"inline({rows})")


def stack_report(cells: DataFrame, profile: str = BASELINE, digits: int = 2) -> DataFrame:
    """The six analyses over ``cells`` as stacked rows.

    ``baseline``: a coin is averaged over its non-null prices and has no row
    when all are null; means and totals are rounded to ``digits`` places,
    halves away from zero; the region metric is ``record_count``.
    ``cached``: nothing is rounded, a coin whose prices are all null keeps a
    row with a null mean, and the region metric is ``count``.
    """
    return _stack(_grouped(cells), profile, digits)


def market_report(df: DataFrame, profile: str = BASELINE, digits: int = 2) -> DataFrame:
    """Stacked report over market records (lazy, one scan when run)."""
    return stack_report(report_cells(df.select(*ANALYSIS_COLUMNS)), profile, digits)


def avg_price_rows(report: DataFrame) -> DataFrame:
    """The per-coin mean prices of a stacked report as
    ``(crypto_type, avg_price_usd)``, in no order (see ``avg_price_order``)."""
    return report.where(F.col("analysis") == F.lit("avg_price_by_crypto")).select(
        F.col("group_key").alias("crypto_type"), F.col("value").alias("avg_price_usd")
    )


@dataclass
class ReportRun:
    """Outcome of one report job.

    ``results`` is the stacked report read back from ``report_path``;
    ``avg_price_path`` holds the saved per-coin means; ``partitions`` is the
    partition count of the rebalanced records (cached profile only).
    """

    results: DataFrame
    report_path: str
    avg_price_path: str
    partitions: int | None = None


def run_report(
    records: DataFrame,
    output_dir: str,
    profile: str = BASELINE,
    partitions: int | None = None,
    digits: int = 2,
) -> ReportRun:
    """Run the report job over ``records`` and save its outputs in ``output_dir``.

    ``baseline``: one pass computes all analyses into ``output_dir/report``
    (Parquet); the per-coin means are then written, sorted descending, as
    one headed CSV file into ``output_dir/avg_price_by_crypto``.

    ``cached``: the analysis columns are spread round-robin over
    ``partitions`` partitions (default: the cluster's parallelism) and cached, the cache is filled, the unrounded
    analyses run from it and are written before the cache is released, and
    the raw per-coin means are saved as headerless CSV part files.

    Each target folder is replaced; sibling folders are left alone.
    """
    base = output_dir.rstrip("/")
    report_path = f"{base}/report"
    avg_path = f"{base}/avg_price_by_crypto"
    if profile == BASELINE:
        results = materialize(market_report(records, BASELINE, digits), report_path)
        write_csv(avg_price_rows(results), avg_path, single_file=True, header=True, order_by=avg_price_order())
        return ReportRun(results, report_path, avg_path)
    if profile == CACHED:
        spread, count = rebalance(records.select(*ANALYSIS_COLUMNS), partitions)
        _log.info("records spread over %d partitions", count)
        with cached(spread) as table:
            results = materialize(stack_report(report_cells(table), CACHED, digits), report_path)
            write_csv(avg_price_rows(results), avg_path, single_file=False, header=False)
        return ReportRun(results, report_path, avg_path, count)
    raise ValueError(f"unknown report profile {profile!r}")


def compare_profiles(records: DataFrame, digits: int = 2) -> DataFrame:
    """Baseline and cached reports side by side, one row per figure.

    Rows match on analysis, group_key (null equals null) and metric, the
    cached ``count`` matching ``record_count``. ``differs`` is true when one
    side has no row, or when the cached value rounded to ``digits`` places
    differs from the baseline value (NaN equals NaN, null equals null).
    Both reports come from one set of cells, so the records are read once.
    """
    grouped = _grouped(report_cells(records.select(*ANALYSIS_COLUMNS)))
    base = _stack(grouped, BASELINE, digits).select(
        "analysis", "group_key", "metric", F.col("value").alias("baseline_value"), F.lit(True).alias("in_base")
    )
    other = _stack(grouped, CACHED, digits).select(
        F.col("analysis").alias("c_analysis"),
        F.col("group_key").alias("c_group_key"),
        F.when(F.col("metric") == F.lit("count"), F.lit("record_count")).otherwise(F.col("metric")).alias("c_metric"),
        F.col("value").alias("cached_value"),
        F.lit(True).alias("in_cached"),
    )
    joined = base.join(
        other,
        (base["analysis"] == other["c_analysis"])
        & (base["metric"] == other["c_metric"])
        & base["group_key"].eqNullSafe(other["c_group_key"]),
        "full_outer",
    )
    one_sided = F.col("in_base").isNull() | F.col("in_cached").isNull()
    same = F.round(F.col("cached_value"), digits).eqNullSafe(F.col("baseline_value"))
    return joined.select(
        F.coalesce("analysis", "c_analysis").alias("analysis"),
        F.when(F.col("in_base"), F.col("group_key")).otherwise(F.col("c_group_key")).alias("group_key"),
        F.coalesce("metric", "c_metric").alias("metric"),
        "baseline_value",
        "cached_value",
        (one_sided | ~same).alias("differs"),
    )


def report_sql(baseline: bool, source: str = "market_records") -> str:
    """DuckDB statement of the stacked report over the relation ``source``."""

    def r(expr: str) -> str:
        return duckdb_round_sql(expr, 2) if baseline else expr

    region_metric = "record_count" if baseline else "count"
    price_filter = "WHERE price_usd IS NOT NULL" if baseline else ""
    return f"""
SELECT 'row_count' AS analysis, CAST(NULL AS VARCHAR) AS group_key, 'row_count' AS metric,
       CAST(count(*) AS DOUBLE) AS value FROM {source}
UNION ALL SELECT 'avg_price_by_crypto', crypto_type, 'avg_price_usd', {r("avg(price_usd)")}
  FROM {source} {price_filter} GROUP BY crypto_type
UNION ALL SELECT 'anomaly_counts', NULL, 'anomalies', CAST(count(*) FILTER (WHERE is_anomaly) AS DOUBLE) FROM {source}
UNION ALL SELECT 'anomaly_counts', NULL, 'normal', CAST(count(*) FILTER (WHERE NOT is_anomaly) AS DOUBLE) FROM {source}
UNION ALL SELECT 'region_counts', region, '{region_metric}', CAST(count(*) AS DOUBLE) FROM {source} GROUP BY region
UNION ALL SELECT 'energy_fees', NULL, 'avg_energy_kw', {r("avg(energy_consumption_kw)")} FROM {source}
UNION ALL SELECT 'energy_fees', NULL, 'avg_fees_usd', {r("avg(blockchain_fees_usd)")} FROM {source}
UNION ALL SELECT 'energy_fees', NULL, 'total_fees_usd', {r("sum(blockchain_fees_usd)")} FROM {source}
UNION ALL SELECT 'volume_stats', NULL, 'avg_volume', {r("avg(volume_usd)")} FROM {source}
UNION ALL SELECT 'volume_stats', NULL, 'min_volume',
  {r("min(volume_usd) FILTER (WHERE NOT isnan(volume_usd))")} FROM {source}
UNION ALL SELECT 'volume_stats', NULL, 'max_volume', {r("max(volume_usd)")} FROM {source}
"""


# DuckDB statements stating the stacked reports over the market_records view.
MARKET_REPORT_SQL = report_sql(baseline=True)
MARKET_REPORT_CACHED_SQL = report_sql(baseline=False)
REPORT_PROFILES_DIFF_SQL = f"""
WITH b AS ({MARKET_REPORT_SQL}),
c AS (SELECT analysis, group_key, CASE WHEN metric = 'count' THEN 'record_count' ELSE metric END AS metric, value
      FROM ({MARKET_REPORT_CACHED_SQL}))
SELECT coalesce(b.analysis, c.analysis) AS analysis,
       CASE WHEN b.analysis IS NOT NULL THEN b.group_key ELSE c.group_key END AS group_key,
       coalesce(b.metric, c.metric) AS metric,
       b.value AS baseline_value, c.value AS cached_value,
       b.analysis IS NULL OR c.analysis IS NULL
         OR NOT (({duckdb_round_sql("c.value", 2)}) IS NOT DISTINCT FROM b.value
                 OR coalesce(isnan(c.value) AND isnan(b.value), FALSE)) AS differs
FROM b FULL OUTER JOIN c
  ON b.analysis = c.analysis AND b.metric = c.metric AND b.group_key IS NOT DISTINCT FROM c.group_key
"""
