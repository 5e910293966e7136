"""Partition layout and cache scope of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

FLAT_TYPES = (T.NumericType, T.StringType, T.BinaryType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
SLOW_KEYS = (T.StringType, T.BinaryType, T.BooleanType)
HELD_BYTES = 32 << 20  # rows a task holds before it packs them


def rebalance(df: DataFrame, partitions: int | None = None) -> tuple[DataFrame, int]:
    """Spread rows round-robin over ``partitions`` partitions (by default,
    the cluster's default parallelism).

    Rows are assigned without regard to their values, so partitions are near
    equal in size whatever the skew of any column. With few partitions each
    takes a large share of the table, so rows travel packed by column and
    compressed, in about half the bytes of single rows. Streams and tables with
    nested or interval columns are exchanged row by row. Rows are sorted before
    they are dealt, which keeps the assignment deterministic when a lost task is
    recomputed. Returns the table and its partition count.
    """
    count = partitions or df.sparkSession.sparkContext.defaultParallelism
    # An explicit count is kept by adaptive execution, so it need not be asked for.
    if df.isStreaming or not df.columns or not all(isinstance(field.dataType, FLAT_TYPES) for field in df.schema):
        return df.repartition(count), count
    # Columns go by number, as names may be equal or hold dots.
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    # Numbers and times first: rows that differ there are ordered without comparing texts.
    keys = sorted(numbered.schema, key=lambda field: isinstance(field.dataType, SLOW_KEYS))
    ordered = numbered.sortWithinPartitions(*[field.name for field in keys])
    packed = ordered.mapInArrow(_dealt(count), "part int, rows binary").repartitionById(count, "part")
    return packed.select("rows").mapInArrow(_unpacked, df.schema), count


def _dealt(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deals the rows of a task out in turn to ``count`` parts, as Parquet blocks."""

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks begin at different parts, or many short ones would all fill the first.
        turn = TaskContext.get().partitionId()
        held, size = [], 0

        def blocks() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            for first in range(min(count, table.num_rows)):
                sink = pa.BufferOutputStream()
                rows = table.take(pa.array(range(first, table.num_rows, count)))
                pq.write_table(rows, sink, compression="zstd", write_statistics=False)
                part = pa.array([(turn + first) % count], pa.int32())
                yield pa.RecordBatch.from_arrays([part, pa.array([sink.getvalue().to_pybytes()])], names=["part", "rows"])

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= HELD_BYTES:
                yield from blocks()
                turn += sum(b.num_rows for b in held)
                held, size = [], 0
        if held:
            yield from blocks()

    return blocks_of


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Parquet blocks."""
    for batch in batches:
        for block in batch.column(0):
            yield from pq.read_table(pa.BufferReader(block.as_buffer())).to_batches()


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread over all cores when it has fewer partitions.

    A small input stored as one file is read by one task; CPU-heavy work on
    it (such as parsing text) would then use one core. Large inputs already
    have many partitions and are returned as they are, without a shuffle.
    Rows are hashed on all their columns: deterministic when a task is
    retried, and unlike a round-robin exchange it needs no sort first.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *[df[c] for c in df.columns])


def fill_cache(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Mark ``df`` for caching and fill the cache at once with one pass.

    Blocks lost with an executor are recomputed from the lineage.
    """
    df.persist(level)
    df.count()
    return df


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Scope in which ``df`` is held in cluster memory, filled on entry.

    Analyses inside the scope read the cached copy instead of the source;
    the copy is released on exit, also when the body raises.
    """
    filled = fill_cache(df, level)
    try:
        yield filled
    finally:
        filled.unpersist()
