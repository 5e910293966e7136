"""Near-duplicate documents by MinHash with tensored banding.

Banding with ``n`` tables of ``2 k`` hash values each usually needs ``2 k n``
MinHash values. Here two small collections of ``k``-value half keys are made,
and every pair of one key from each forms a table: ``t * t`` tables for
``2 k t`` values. Documents that meet in a table are candidates; their links
are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinframe.llm import text_arrays
from coinframe.llm.components import connected_components
from coinframe.operators.joins import broadcast_if_small
from coinframe.sources import workspace

HALF_KEYS = 10
"""Half keys per collection: 100 tables. Of links at similarity 0.8 it misses one in 14,000."""
KEY_VALUES = 2
MOST_IDS = 1_000_000
"""Ids are sent to every task up to this number (8 MB), beyond it they are shuffled."""
RARITY_BUCKETS = 1 << 16
"""Shingles are counted by this many hash values, whatever the input's size, to tell common ones."""


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A document's set holds its distinct ``shingle_words``-word shingles; with
    fewer words, the whole sequence as one. Two documents are linked when their
    sets' intersection is at least ``percent`` hundredths of their union.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable over links, itself included. A document without words is alone,
    as is a row with a null id (its component is null). Rows with equal ids are
    one document. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = workspace.materialize(
        texts.mapInArrow(
            _signatures(shingle_words), "doc long, n_shingles long, set_key long, set_check long, lefts array<long>, rights array<long>"
        ),
        workspace.fresh_dir(spark, "signatures"),
    )
    # Equal sets are one node, named by their smallest document.
    same_set = ["n_shingles", "set_key", "set_check"]
    worded = signed.where("n_shingles > 0 AND doc IS NOT NULL")
    nodes = worded.groupBy(*same_set).agg(F.min("doc").alias("node"), F.first("lefts").alias("lefts"), F.first("rights").alias("rights"))
    nodes = workspace.materialize(nodes, workspace.fresh_dir(spark, "shingle-sets"))
    keys = nodes.select("node", F.explode("lefts").alias("left"), "rights").select(
        "node", "left", F.explode("rights").alias("right")
    ).select("node", F.xxhash64("left", "right").alias("key"))
    tables = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = workspace.materialize(
        keys.join(tables.select("key", "first"), "key"), workspace.fresh_dir(spark, "shared-tables")
    )
    involved = members.select(F.col("node").alias("id")).distinct()
    involved = workspace.materialize(involved, workspace.fresh_dir(spark, "candidates"))
    sets = workspace.materialize(
        texts.join(broadcast_if_small(involved, MOST_IDS), F.expr("doc = id"), "left_semi")
        .mapInArrow(_sets(shingle_words), "id long, shingles array<long>"),
        workspace.fresh_dir(spark, "candidate-sets"),
    )
    # Members are compared with the first document of their tables, each with
    # one at a time: most groups are connected after that, and tables whose
    # members are connected need no more comparisons.
    compared = spark.createDataFrame([], "a long, b long, shared int, united int")
    found = spark.createDataFrame([], "id long, component long")
    for last in (False, False, True):
        component = lambda name: F.coalesce(f"{name}_component", name)
        placed = members.where("node != first")
        for name in ("first", "node"):
            placed = placed.join(found.toDF(name, f"{name}_component"), name, "left")
        open_pairs = placed.where(component("first") != component("node")).select(F.col("first").alias("a"), F.col("node").alias("b"))
        open_pairs = open_pairs.join(compared.select("a", "b"), ["a", "b"], "left_anti")
        pairs = open_pairs.distinct() if last else open_pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
        fresh = _compared(pairs, sets)
        compared = compared.unionByName(fresh)
        links = compared.where(_linked(percent)).select("a", "b")
        if fresh.where(_linked(percent)).head() is None and last:
            break
        found = connected_components(links)

    # What first documents leave apart may still be linked.
    placed = members.join(found.withColumnRenamed("id", "node"), "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component")
    )
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = placed.join(split.select("key"), "key").select("node", "component").distinct()
    apart = workspace.materialize(apart, workspace.fresh_dir(spark, "still-apart"))
    more = _compared(_pairs_sharing_rare_shingles(apart, sets, percent), sets).where(_linked(percent)).select("a", "b")
    if more.head() is not None:
        found = connected_components(links.unionByName(more))

    grouped = nodes.join(found.withColumnRenamed("id", "node"), "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component")
    )
    shared_sets = grouped.join(signed.select("doc", *same_set), same_set, "right")
    alone = F.when((F.col("n_shingles") > 0) & F.col("doc").isNotNull(), F.col("component")).otherwise(F.col("doc"))
    return shared_sets.select(F.col("doc").alias(doc_id), "n_shingles", alone.alias("component_id"))


def keep_one(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near duplicates of a smaller id, columns unchanged.

    Options and edge cases are those of :func:`near_duplicates`; rows with a
    null id and documents without words stay.
    """
    groups = near_duplicates(documents, doc_id, text, **options)
    dropped = groups.where(F.col(doc_id) != F.col("component_id")).select(F.col(doc_id).alias("a dropped id")).distinct()
    dropped = workspace.materialize(dropped, workspace.fresh_dir(documents.sparkSession, "near-duplicates"))
    return documents.join(broadcast_if_small(dropped, MOST_IDS), F.col(f"`{doc_id}`").cast("long") == F.col("a dropped id"), "left_anti")


def _linked(percent: int) -> Column:
    return 100 * F.col("shared") >= percent * F.col("united")


def _pairs_sharing_rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different components that can be links.

    With all sets in one common order, linked sets share a shingle among their
    first ones, and enough follows it in both. Rare shingles come first, so
    texts that share a long passage or are copies with too many changes seldom
    meet. Any order gives every link; the counts behind this one only save work.
    """
    spark = nodes.sparkSession
    own = sets.join(broadcast_if_small(nodes.select(F.col("node").alias("id")), MOST_IDS), "id", "left_semi")
    bucket = F.col("shingle").bitwiseAND(RARITY_BUCKETS - 1).cast("int").alias("bucket")
    counted = own.select(F.explode("shingles").alias("shingle")).groupBy(bucket).count().toArrow()
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["count"].to_numpy()
    firsts = own.mapInArrow(_rarest(counts, percent), "node long, shingle long, size int, after int").join(nodes, "node")
    firsts = workspace.materialize(firsts, workspace.fresh_dir(spark, "rare-shingles"))
    split = firsts.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    met = firsts.join(split.select("shingle", "low"), "shingle")
    others = met.select("shingle", *(F.col(name).alias(f"other_{name}") for name in ("node", "component", "size", "after")))
    return (
        met.where("component != low").join(others, "shingle")
        .where("component != other_component AND (other_component = low OR node < other_node)")
        .where((100 + percent) * F.least("after", "other_after") >= percent * (F.col("size") + F.col("other_size")))
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
        .distinct()
    )


def _rarest(counts: np.ndarray, percent: int) -> Callable:
    """The first shingles of each set, rarest first, with the set's size and how
    many of its shingles do not come before."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("shingles")
            sizes = column.value_lengths().to_numpy().astype(np.int64)
            shingles = column.flatten().to_numpy()
            rows = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((shingles, counts[shingles & (RARITY_BUCKETS - 1)], rows))
            after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(shingles))
            size = sizes[rows]
            first = 100 * after >= percent * size
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(batch.column("id").to_numpy()[rows[first]]), pa.array(shingles[order][first]),
                    pa.array(size[first].astype(np.int32)), pa.array(after[first].astype(np.int32)),
                ],
                names=["node", "shingle", "size", "after"],
            )

    return rows_of


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Sizes of the intersection and union of each pair's full sets."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    compared = (
        pairs.join(side("b"), "b").join(side("a"), "a")
        .select("a", "b", shared.alias("shared"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
        .select("a", "b", "shared", (F.col("sizes") - F.col("shared")).alias("united"))
    )
    return workspace.materialize(compared, workspace.fresh_dir(pairs.sparkSession, "compared"))


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted by row: values and rows."""
    data, offsets = text_arrays.flat(texts)
    starts, ends, rows = text_arrays.word_spans(data, offsets)
    words = text_arrays.SpanHasher(data, fold_case=True)(starts, ends)
    shingles, inside = text_arrays.sequence_hashes(words, rows, length)
    shingles, shingle_rows = shingles[inside], rows[: len(inside)][inside]
    # Fewer words than a shingle has: the sequence, named by its length as well.
    counts = np.bincount(rows, minlength=len(texts))
    firsts = np.concatenate(([0], np.cumsum(counts)))
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        if len(short):
            names, _ = text_arrays.sequence_hashes(words, rows, size)
            shingles = np.concatenate((shingles, text_arrays.mix(names[firsts[short]] + np.uint64(size))))
            shingle_rows = np.concatenate((shingle_rows, short))
    order = np.lexsort((shingles, shingle_rows))
    shingles, shingle_rows = shingles[order], shingle_rows[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (shingle_rows[1:] != shingle_rows[:-1])
    return shingles[new], shingle_rows[new]


def _signatures(length: int) -> Callable:
    seeds = text_arrays.mix(np.arange(1, 2 * HALF_KEYS * KEY_VALUES + 3, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    factors = text_arrays.mix(seeds) | np.uint64(1)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, "text"):
            shingles, rows = shingle_sets(block.column("text"), length)
            counts = np.bincount(rows, minlength=len(block))
            worded = np.flatnonzero(counts)
            firsts = np.concatenate(([0], np.cumsum(counts[worded])))[:-1]
            smallest = lambda i: np.minimum.reduceat((shingles ^ seeds[i]) * factors[i], firsts) if len(worded) else shingles[:0]
            sides = []
            for number in range(2 * HALF_KEYS):
                key = np.full(len(worded), number, np.uint64)
                for value in range(KEY_VALUES):
                    key = text_arrays.mix(key + smallest(number * KEY_VALUES + value))
                sides.append(key)
            halves = np.zeros((len(block), 2 * HALF_KEYS), np.uint64)
            if len(worded):
                halves[worded] = np.stack(sides, axis=1)
            totals = np.zeros((2, len(block)), np.uint64)
            for i in range(2 if len(worded) else 0):
                totals[i, worded] = np.add.reduceat(text_arrays.mix(shingles ^ seeds[-1 - i]), firsts)
            cuts = pa.array(np.arange(len(block) + 1, dtype=np.int32) * HALF_KEYS)
            lists = [
                pa.ListArray.from_arrays(cuts, pa.array(np.ascontiguousarray(part).view(np.int64).ravel()))
                for part in (halves[:, :HALF_KEYS], halves[:, HALF_KEYS:])
            ]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), pa.array(counts), *(pa.array(t.view(np.int64)) for t in totals), *lists],
                names=["doc", "n_shingles", "set_key", "set_check", "lefts", "rights"],
            )

    return rows_of


def _sets(length: int) -> Callable:
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, "text"):
            shingles, rows = shingle_sets(block.column("text"), length)
            cuts = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(block))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), pa.ListArray.from_arrays(pa.array(cuts), pa.array(shingles.view(np.int64)))],
                names=["id", "shingles"],
            )

    return rows_of
