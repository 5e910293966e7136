"""Web pages as WARC archives, and the capture index over them.

Pages are written as gzip-compressed WARC 1.1 files by Spark's own text
writer, so they land on any file system the cluster can reach. A payload that
several pages share is stored once; the others become revisit records. Reading
walks the records by their Content-Length, so payloads may hold anything.

The index lists every capture by URL key and time. Each archive yields a
locally sorted run; sampled splitters cut the runs into ranges, and each range
merges its slices of all runs with a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm.loser_tree import merge_sorted
from coinframe.operators.joins import broadcast_if_small
from coinframe.sources import workspace

RECORD_END = "\r\n\r\n"
ID_PREFIX = "urn:page:"
RUN_COLUMNS = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, archive string"
)
NAMES = [column.split()[0] for column in RUN_COLUMNS.split(", ")]


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    digits = [F.conv(F.substring(F.sha1(payload), start, 10), 16, 32) for start in (1, 11, 21, 31)]
    return F.translate(
        F.concat(*[F.lpad(part, 8, "0") for part in digits]),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    pages_per_archive: int = 4000,
) -> str:
    """Write one record per row into WARC files under ``folder``; returns it.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is the response and the others revisit it. A null
    payload is empty, a null URL or time is left out of the header, and rows
    with a null id are responses of their own. Rows that repeat an id with the
    same payload are all responses or all revisits. Other columns are ignored.
    """
    rows = pages.select(
        F.col(page_id).cast("long").alias("id"),
        F.regexp_replace(F.col(url), r"[\x00-\x20]", "").alias("url"),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.coalesce(F.col(html), F.lit("")).alias("payload"),
    ).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    shared = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").select(F.col("digest").alias("shared_digest"), "first")
    )
    shared = workspace.materialize(shared, workspace.fresh_dir(pages.sparkSession, "shared-payloads"))
    rows = rows.join(broadcast_if_small(shared), F.expr("digest = shared_digest AND id > first"), "left")

    revisits = F.col("first").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(RECORD_END),
    )
    block = F.concat(http, F.when(revisits, F.lit("")).otherwise(F.col("payload")))
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisits, F.lit("revisit")).otherwise("response")),
        F.lit(f"WARC-Record-ID: <{ID_PREFIX}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">\r\n"),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.col("date")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.concat(F.lit(f"<{ID_PREFIX}"), F.col("first").cast("string"), F.lit(">"))),
        F.when(revisits, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(RECORD_END),
        block,
    )
    writer = rows.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", pages_per_archive).text(folder)
    return folder


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content block of every record of a
    gzip-compressed WARC file; one record is held at a time."""
    unzip, rest, held = zlib.decompressobj(31), memoryview(archive), bytearray()

    def fill(size: int) -> bool:
        nonlocal unzip, rest
        while len(held) < size and (len(rest) or unzip.unconsumed_tail):
            held.extend(unzip.decompress(unzip.unconsumed_tail or rest[: 1 << 16], 1 << 20))
            if not unzip.unconsumed_tail:
                rest = rest[1 << 16 :]
            if unzip.eof:  # another member may follow
                left = unzip.unused_data
                rest = memoryview(left + bytes(rest)) if left else rest
                unzip = zlib.decompressobj(31)
        return len(held) >= size

    while fill(1):
        size = 1 << 10
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not fill(size):
                raise ValueError("the archive ends within a record's header")
            size *= 2
        lines = held[:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        length = int(headers["content-length"])
        if not fill(end + 4 + length + 4):
            raise ValueError("the archive ends within a record")
        yield headers, bytes(held[end + 4 : end + 4 + length])
        del held[: end + 4 + length + 4]


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the right, then path and sorted query."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = "&".join(sorted(parts.query.split("&")))
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{query}" if query else "")


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number else None


def _order(capture: tuple[Any, ...]) -> tuple[Any, ...]:
    """URL key, time, id; captures without an id come last."""
    return capture[0], capture[1], capture[2] is None, capture[2] or 0


def _capture(headers: dict[str, str], block: bytes, archive: str) -> tuple[Any, ...]:
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {headers['warc-record-id']} in {archive} is damaged")
    return (
        url_key(headers.get("warc-target-uri")), headers.get("warc-date", ""), _page(headers["warc-record-id"]),
        kind, _page(headers.get("warc-refers-to")), digest, size, archive,
    )


def _batch(captures: list[tuple[Any, ...]], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*captures) if captures else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_ARROW = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
_SCHEMA = pa.schema([(name, _ARROW[kind]) for name, kind in (column.split() for column in RUN_COLUMNS.split(", "))])


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            archive = memoryview(content.as_buffer())
            yield _batch(sorted((_capture(*r, path.rpartition("/")[2]) for r in records(archive)), key=_order), _SCHEMA)


def capture_index(spark: SparkSession, folder: str, captures_per_range: int = 50_000) -> DataFrame:
    """Every capture in the archives of ``folder``, in global order.

    Columns: ``range_no`` and ``place`` (together the order by URL key, time
    and id), ``url_key``, ``captured_at``, ``page_id``, ``record_type``,
    ``refers_to``, ``payload_digest``, ``payload_bytes`` (of the full payload,
    for revisits too) and ``archive``. Response payloads are checked against
    their digests. A folder without records gives an empty index.
    """
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = workspace.materialize(archives.mapInArrow(_sorted_runs, RUN_COLUMNS), workspace.fresh_dir(spark, "capture-runs"))
    ranges = max(1, runs.count() // captures_per_range)
    # Splitters come from a bounded sample; they set the balance, not the result.
    sample = runs.select("url_key", "captured_at", "page_id").orderBy(F.xxhash64("page_id", "url_key")).limit(min(20 * ranges, 100_000))
    keys = sorted(_order(tuple(row)) for row in sample.collect())
    splitters = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []
    sliced = runs.mapInArrow(_slices(splitters), f"range_no int, captures array<struct<{RUN_COLUMNS}>>")
    return (
        sliced.repartitionByRange(ranges, "range_no")
        .sortWithinPartitions("range_no")
        .mapInArrow(_merge_ranges, f"range_no int, place int, {RUN_COLUMNS}")
    )


def _slices(splitters: list[tuple[Any, ...]]) -> Callable:
    """Cut every sorted run at the splitters."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders = [_order(c) for c in zip(*(batch.column(n).to_pylist() for n in NAMES[:3]))]
            # A batch holds the end of one archive's run and the start of the next.
            starts = [0, *(i for i in range(1, len(orders)) if orders[i] < orders[i - 1]), len(orders)]
            cuts, numbers = [0], []
            for start, stop in zip(starts, starts[1:]):
                while start < stop:
                    number = bisect_right(splitters, orders[start])
                    end = bisect_left(orders, splitters[number], start, stop) if number < len(splitters) else stop
                    numbers.append(number)
                    cuts.append(end)
                    start = end
            captures = pa.StructArray.from_arrays(batch.columns, fields=list(batch.schema))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(numbers, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), captures),
                ],
                names=["range_no", "captures"],
            )

    return rows_of


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("range_no", pa.int32()), ("place", pa.int32()), *_SCHEMA])

    def merged(number: int, slices: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
        runs = [zip(*(part.field(i).to_pylist() for i in range(len(NAMES)))) for part in slices]
        rows = []
        for place, capture in enumerate(merge_sorted(runs, _order)):
            rows.append((number, place, *capture))
            if len(rows) == 10_000:
                yield _batch(rows, schema)
                rows = []
        yield _batch(rows, schema)

    current, slices = None, []
    for batch in batches:
        for number, part in zip(batch.column("range_no").to_pylist(), batch.column("captures")):
            if number != current and slices:
                yield from merged(current, slices)
                slices = []
            current = number
            slices.append(part.values)
    if slices:
        yield from merged(current, slices)
