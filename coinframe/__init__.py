"""Batch and streaming analytics over crypto market records on Apache Spark.

The library reads market records (typed Parquet tables or raw comma-separated
export files), enriches them with exchange attributes, and computes the market
report: record counts, mean price per coin, anomaly-flag counts, records per
region, energy and fee summaries and traded-volume statistics, in batch or as
a restartable Structured Streaming job. It also generates reproducible
synthetic market tables of any size; ``python -m coinframe`` runs the jobs
from the command line.

Every operator is a plain function over ``DataFrame`` and ``Column`` built from
Spark's own expressions, so Catalyst prunes columns, pushes filters into the
scan and plans partial aggregation; nothing runs row by row in Python.
"""

__version__ = "0.1.0"
