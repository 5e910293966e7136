"""The baseline market report kept current while export files arrive.

Source: a folder where export files land as Parquet files of
``(file_name, line_no, line)`` rows, each export file whole inside one
landing file. Spark's file stream source records in its checkpoint which
landing files each micro-batch read, so after a stop and restart no landing
file is lost or read twice.

Each micro-batch (``foreachBatch``):

1. drops export files whose name an earlier batch already took (a re-sent
   copy under the same name counts once; under another name it is new);
2. parses the remaining lines as the batch scan does (header per file,
   cells bound by name, copies of a line collapsed);
3. writes the batch's report cells to ``state/cells/batch_id=<id>`` and the
   names it took, each with its number of rows, to
   ``state/seen_files/batch_id=<id>``;
4. with ``keep_history``, writes the report as it then stands to
   ``state/reports/batch_id=<id>``, unless the batch took no file.

The first two writes replace exactly their batch's folder, and step 1 only looks at
batches with a smaller id, so a batch that is replayed after a failure
rewrites the same output: progress and running totals survive restarts
without loss or double counting. Late rows need no special care: cells are
keyed by coin and region, not time, so nothing is dropped for lateness.
The report at any moment merges all cells (see ``coinframe.plans.report``).
A batch's report is one file, which appears when it is complete, and merges only
cells of batches up to its own; a replayed batch leaves it as it is.

A long-running stream leaves one small cells folder per batch. ``compact``
merges every batch written so far into a snapshot ``state/snapshots/upto=<id>``;
a report then reads the newest snapshot plus only the batches after it, so
its cost no longer grows with the number of batches. Batch folders are kept:
a batch replayed after the snapshot rewrites a folder the report skips.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coinframe.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small
from coinframe.plans.report import BASELINE, CELL_KEYS, REPORT_SCHEMA, merge_cells, report_cells, stack_report
from coinframe.schema import ANALYSIS_COLUMNS, RECORD_SCHEMA
from coinframe.sources.export_lines import scan_export_lines

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


class ReportStream:
    """A restartable streaming report over one landing folder.

    ``state_dir`` holds the stream checkpoint and the running totals; it
    must be on storage every executor and a restarted driver can reach.
    ``compact_every`` merges the running totals into a snapshot after every
    that many batches (see ``compact``). ``keep_history`` writes a report after
    every batch that takes files (see ``history``).
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        state_dir: str,
        max_files_per_trigger: int | None = None,
        max_broadcast_files: int = BROADCAST_ROW_LIMIT,
        compact_every: int | None = None,
        keep_history: bool = False,
    ) -> None:
        self.spark = spark
        self.landing_dir = landing_dir
        self.state_dir = state_dir.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger
        self.max_broadcast_files = max_broadcast_files
        self.compact_every = compact_every
        self.keep_history = keep_history

    @property
    def checkpoint_dir(self) -> str:
        return f"{self.state_dir}/checkpoint"

    @property
    def cells_dir(self) -> str:
        return f"{self.state_dir}/cells"

    @property
    def seen_dir(self) -> str:
        return f"{self.state_dir}/seen_files"

    def _read_state(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # Nothing was written yet.
            return self.spark.createDataFrame([], schema)

    def _cells_schema(self) -> T.StructType:
        empty = self.spark.createDataFrame([], RECORD_SCHEMA).select(*ANALYSIS_COLUMNS)
        fields = report_cells(empty).schema.fields
        return T.StructType(list(fields) + [T.StructField("batch_id", T.LongType())])

    def _seen_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField("file_name", T.StringType()),
                T.StructField("row_count", T.LongType()),
                T.StructField("batch_id", T.LongType()),
            ]
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of landed lines into the running totals."""
        batch.persist()
        try:
            names = batch.select("file_name").distinct()
            # One count of the batch's file names decides both broadcasts.
            n_names = names.count()
            names = broadcast_if_small(names, self.max_broadcast_files, known_rows=n_names)
            earlier = self._read_state(self.seen_dir, self._seen_schema()).where(
                F.col("batch_id") < F.lit(batch_id)
            )
            # Probe the growing table of taken names with this batch's few
            # names (broadcast), so it is scanned but never shuffled.
            taken = earlier.select("file_name").join(names, "file_name", "left_semi").distinct()
            # The names stay few enough to broadcast, so the lines are not shuffled by file.
            fresh = names.join(taken, "file_name", "left_anti")
            few = broadcast_if_small(fresh, self.max_broadcast_files, known_rows=n_names)
            lines = batch.join(few, "file_name", "left_semi")
            records = scan_export_lines(lines, self.max_broadcast_files, known_files=n_names)
            by_file = report_cells(records.select("file_name", *ANALYSIS_COLUMNS), ["file_name", *CELL_KEYS]).persist()
            merge_cells(by_file).write.mode("overwrite").parquet(f"{self.cells_dir}/batch_id={batch_id}")
            rows = by_file.groupBy("file_name").agg(F.sum("n").alias("row_count"))
            counted = fresh.join(rows, "file_name", "left").select("file_name", F.coalesce("row_count", F.lit(0)).alias("row_count"))
            counted.write.mode("overwrite").parquet(f"{self.seen_dir}/batch_id={batch_id}")
            by_file.unpersist()
            if self.keep_history:
                self._write_report(batch_id)
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                self.compact()
        finally:
            batch.unpersist()

    def _writer(self):
        reader = self.spark.readStream.schema(LINES_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        stream = reader.parquet(self.landing_dir)
        return (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint_dir)
        )

    def run_available(self) -> None:
        """Process every file landed so far, then stop."""
        query = self._writer().trigger(availableNow=True).start()
        query.awaitTermination()

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Keep processing newly landed files every ``every`` until stopped."""
        return self._writer().trigger(processingTime=every).start()

    @property
    def snapshots_dir(self) -> str:
        return f"{self.state_dir}/snapshots"

    def _snapshot_schema(self) -> T.StructType:
        fields = [f for f in self._cells_schema().fields if f.name != "batch_id"]
        return T.StructType(fields + [T.StructField("upto", T.LongType())])

    def _latest_snapshot(self, last_batch: int | None = None) -> int | None:
        snapshots = self._read_state(self.snapshots_dir, self._snapshot_schema())
        if last_batch is not None:
            snapshots = snapshots.where(F.col("upto") <= F.lit(last_batch))
        return snapshots.agg(F.max("upto")).first()[0]

    def _current_cells(self, last_batch: int | None = None) -> DataFrame:
        """The newest snapshot plus the batches written after it, up to
        ``last_batch`` if given."""
        cells = self._read_state(self.cells_dir, self._cells_schema())
        if last_batch is not None:
            cells = cells.where(F.col("batch_id") <= F.lit(last_batch))
        upto = self._latest_snapshot(last_batch)
        if upto is None:
            return cells.drop("batch_id")
        newer = cells.where(F.col("batch_id") > F.lit(upto)).drop("batch_id")
        snapshot = self._read_state(self.snapshots_dir, self._snapshot_schema()).where(F.col("upto") == F.lit(upto))
        return snapshot.drop("upto").unionByName(newer)

    def compact(self) -> int | None:
        """Merge every batch written so far into a new snapshot; returns the
        last batch id it covers (None when no batch was written)."""
        cells = self._read_state(self.cells_dir, self._cells_schema())
        upto = cells.agg(F.max("batch_id")).first()[0]
        if upto is None or upto == self._latest_snapshot():
            return upto
        merged = merge_cells(self._current_cells())
        merged.write.mode("overwrite").parquet(f"{self.snapshots_dir}/upto={upto}")
        return upto

    def report(self, profile: str = BASELINE, digits: int = 2) -> DataFrame:
        """The stacked report over every file taken so far."""
        return stack_report(self._current_cells(), profile, digits)

    @property
    def reports_dir(self) -> str:
        return f"{self.state_dir}/reports"

    def _reports_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("files_taken", T.LongType()), *REPORT_SCHEMA.fields, T.StructField("batch_id", T.LongType())]
        )

    def _write_report(self, batch_id: int) -> None:
        """The report over the files taken up to ``batch_id``, once."""
        written = self._read_state(self.reports_dir, self._reports_schema())
        if not written.where(F.col("batch_id") == F.lit(batch_id)).isEmpty():
            return
        seen = self._read_state(self.seen_dir, self._seen_schema()).where(F.col("batch_id") <= F.lit(batch_id))
        taken = seen.agg(F.count(F.lit(1)).alias("files"), F.max("batch_id").alias("last")).first()
        if taken.last != batch_id:
            return  # the batch took no file
        report = stack_report(self._current_cells(batch_id), BASELINE, 2).select(F.lit(taken.files).alias("files_taken"), "*")
        report.coalesce(1).write.mode("overwrite").parquet(f"{self.reports_dir}/batch_id={batch_id}")

    def history(self) -> DataFrame:
        """Every batch's report, with the number of files taken by then."""
        reports = self._read_state(self.reports_dir, self._reports_schema())
        return reports.select("batch_id", "files_taken", *REPORT_SCHEMA.fieldNames())

    def progress(self) -> DataFrame:
        """Every file taken: its batch and rows, and all files and rows of that batch."""
        seen = self._read_state(self.seen_dir, self._seen_schema())
        totals = seen.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_files"), F.sum("row_count").alias("batch_rows"))
        return seen.join(totals, "batch_id").select("batch_id", "file_name", "row_count", "batch_files", "batch_rows")
