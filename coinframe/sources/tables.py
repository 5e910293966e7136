"""Named Parquet tables under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKET_RECORDS = "market_records"
MARKET_CSV_LINES = "market_csv_lines"
MARKET_EXPORT_FILES = "market_export_files"
EXCHANGE_PROFILES = "exchange_profiles"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (any Hadoop file system URI)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; Catalyst prunes its columns and pushes filters
    into the Parquet reader."""
    return spark.read.parquet(table_path(base_dir, name))
