"""Dataset checklist: is a market table big and varied enough to study?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Thresholds of the checklist: rows, columns, distinct column types and
# text (categorical) columns a usable market table must reach.
MIN_ROWS = 100_000
MIN_COLUMNS = 6
MIN_TYPES = 3
MIN_CATEGORICAL = 1


def type_family(data_type: T.DataType) -> str:
    """Name under which a column type counts: each of bigint, int, double,
    boolean, string, date and timestamp (with or without zone) once."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return data_type.simpleString()


def dataset_checklist(
    df: DataFrame,
    min_rows: int = MIN_ROWS,
    min_columns: int = MIN_COLUMNS,
    min_types: int = MIN_TYPES,
    min_categorical: int = MIN_CATEGORICAL,
) -> DataFrame:
    """Four rows ``(criterion, observed, threshold, passed)``.

    Rows are counted exactly in one aggregate; the column, type and
    categorical counts come from the declared schema, so nulls never change
    them.
    """
    fields = df.schema.fields
    columns = len(fields)
    types = len({type_family(f.dataType) for f in fields})
    categorical = sum(1 for f in fields if isinstance(f.dataType, T.StringType))

    def criterion(name: str, observed, threshold: int):
        return F.struct(
            F.lit(name).alias("criterion"),
            observed.cast("bigint").alias("observed"),
            F.lit(threshold).cast("bigint").alias("threshold"),
            (observed >= F.lit(threshold)).alias("passed"),
        )

    rows = F.col("rows")
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.inline(
            F.array(
                criterion("rows", rows, min_rows),
                criterion("columns", F.lit(columns), min_columns),
                criterion("data_types", F.lit(types), min_types),
                criterion("categorical_columns", F.lit(categorical), min_categorical),
            )
        )
    )


# DuckDB statement stating the checklist for the market_records view.
DATASET_CHECKLIST_SQL = f"""
WITH cols AS (
  SELECT CASE WHEN data_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP' ELSE data_type END AS family
  FROM information_schema.columns WHERE table_name = 'market_records'
), counts AS (
  SELECT 'rows' AS criterion, (SELECT count(*) FROM market_records) AS observed, {MIN_ROWS} AS threshold
  UNION ALL SELECT 'columns', (SELECT count(*) FROM cols), {MIN_COLUMNS}
  UNION ALL SELECT 'data_types', (SELECT count(DISTINCT family) FROM cols), {MIN_TYPES}
  UNION ALL SELECT 'categorical_columns', (SELECT count(*) FROM cols WHERE family = 'VARCHAR'), {MIN_CATEGORICAL}
)
SELECT criterion, CAST(observed AS BIGINT) AS observed, CAST(threshold AS BIGINT) AS threshold,
       observed >= threshold AS passed
FROM counts
"""
