"""Join documents by the Jaccard similarity of their word n-grams.

With all sets in one common order, two sets that are similar enough share one of
their first n-grams, their *prefixes*. That holds under any order, so it is
asked under several: pairs come from the prefixes of one order, go on only if
the prefixes of every other order meet too, and are then verified on full sets.
Every order puts common n-grams last, so that widespread passages do not bring
documents together; otherwise they differ.

Most pairs share a part of their text only. These are told apart first, by a
*sketch* of each set: as many bits as n-grams or up to twice that, each n-gram
flipping one. Bits that differ need an n-gram that one set lacks, so sets with
too many of them can't be linked.

Groups of similar documents are large at times. Documents are first compared
with the smallest one that they meet, which connects most of a group, and all
pairs are made only between what is still apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinframe.llm import text_arrays
from coinframe.llm.components import connected_components
from coinframe.llm.minhash_dedup import shingle_sets
from coinframe.operators.joins import broadcast_if_small
from coinframe.sources import workspace

COUNTERS = 1 << 16
"""N-grams are counted by this many hash values, whatever the input's size, to tell common ones."""
MORE_ORDERS = 2
"""Orders beside the first."""
MOST_ROWS = 1_000_000
"""Ids and n-grams are sent to every task up to this many (8 MB), beyond it they are shuffled."""


def similar_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents linked by an n-gram similarity of ``percent`` or more.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A document's set holds its distinct ``shingle_words``-word n-grams; with
    fewer words, the whole sequence as one. Two documents are linked when their
    sets' intersection is at least ``percent`` hundredths of their union.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable over links, itself included. A document without words is alone,
    as is a row with a null id (its component is null). Rows with equal ids are
    one document. Other columns are ignored.
    """
    spark = documents.sparkSession
    save = lambda df, label: workspace.materialize(df, workspace.fresh_dir(spark, label))
    texts = documents.select(F.col(f"`{doc_id}`").cast("long").alias("doc"), F.col(f"`{text}`").alias("text"))
    counts = _ngram_counts(texts, shingle_words)
    kinds = "doc long, n_shingles long, set_key long, set_check long, prefix array<long>, others array<array<int>>, sketch array<long>"
    named = save(texts.mapInArrow(_prefixes(shingle_words, percent, counts), kinds), "ngram-prefixes")
    # Equal sets are one node, named by their smallest document.
    same_set = ["n_shingles", "set_key", "set_check"]
    worded = named.where("n_shingles > 0 AND doc IS NOT NULL")
    nodes = save(worded.groupBy(*same_set).agg(F.min("doc").alias("node")), "ngram-sets")

    # ``after`` counts the n-grams of the set that do not come before this one.
    firsts = worded.join(broadcast_if_small(nodes.select("node"), MOST_ROWS), F.expr("doc = node"), "left_semi")
    firsts = firsts.select("doc", "n_shingles", F.posexplode("prefix").alias("place", "ngram")).select(
        "ngram", F.col("doc").alias("node"), F.col("n_shingles").alias("size"), (F.col("n_shingles") - F.col("place")).alias("after")
    )
    # A window shuffles the n-grams once; counting them first and joining would do so twice.
    alike = Window.partitionBy("ngram")
    met = firsts.withColumns({"first": F.min("node").over(alike), "last": F.max("node").over(alike)}).where("first < last")
    members = save(met.drop("last"), "documents-by-ngram")

    compared = spark.createDataFrame([], "a long, b long, linked boolean")
    found = spark.createDataFrame([], "id long, component long")
    enough = F.expr(f"{100 + percent} * least(after, other_after) >= {percent} * (size + other_size)")
    for everything in (False, False, True):
        placed = members.join(found.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
        if everything:
            apart = placed.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            placed = save(placed.join(apart.select("ngram"), "ngram"), "documents-still-apart")
            others = placed.select("ngram", *(F.col(name).alias(f"other_{name}") for name in ("node", "component", "size", "after")))
            pairs = placed.join(others, "ngram").where("node < other_node AND component != other_component").where(enough)
            pairs = pairs.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
        else:
            heads = found.toDF("first", "first_component")
            pairs = placed.join(heads, "first", "left").where("node != first AND component != coalesce(first_component, first)")
            pairs = pairs.select(F.col("first").alias("a"), F.col("node").alias("b")).join(compared.select("a", "b"), ["a", "b"], "left_anti")
            pairs = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
        compared = compared.unionByName(save(_verified(pairs, named, texts, shingle_words, percent), "compared-sets"))
        found = connected_components(compared.where("linked").select("a", "b"))

    grouped = nodes.join(found.withColumnRenamed("id", "node"), "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component")
    )
    alone = F.when((F.col("n_shingles") > 0) & F.col("doc").isNotNull(), F.col("component")).otherwise(F.col("doc"))
    return grouped.join(named.select("doc", *same_set), same_set, "right").select(
        F.col("doc").alias(doc_id), "n_shingles", alone.alias("component_id")
    )


def _verified(pairs: DataFrame, named: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs with whether they are ``linked``. Only those of similar sketches
    whose prefixes meet under every other order are compared in full."""
    save = lambda df, label: workspace.materialize(df, workspace.fresh_dir(pairs.sparkSession, label))
    pairs = save(pairs, "pairs-under-one-order")
    judged = _beside_pairs(pairs, named, ["n_shingles", "sketch"]).select("a", "b", _may_be_linked(percent).alias("open"))
    judged = save(judged, "pairs-by-sketch")
    meets = F.lit(True)
    for order in range(MORE_ORDERS):
        meets &= F.arrays_overlap(F.col("a_others")[order], F.col("b_others")[order])
    ordered = _beside_pairs(judged.where("open").select("a", "b").distinct(), named, ["others"]).select("a", "b", meets.alias("open"))
    ordered = save(ordered, "pairs-under-all-orders")
    full = _beside_pairs(ordered.where("open").select("a", "b").distinct(), texts, ["text"])
    compared = full.mapInArrow(_compared(length, percent), "a long, b long, linked boolean")
    apart = judged.unionByName(ordered).where("NOT open")
    return compared.unionByName(apart.select("a", "b", F.lit(False).alias("linked")))


def _may_be_linked(percent: int) -> Column:
    """Whether a pair's sizes and sketches allow a link."""
    sizes = F.expr(f"100 * least(a_n_shingles, b_n_shingles) >= {percent} * greatest(a_n_shingles, b_n_shingles)")
    words = F.least(F.size("a_sketch"), F.size("b_sketch"))

    def folded(sketch: str) -> Column:
        # Both halves of a sketch laid over each other are the sketch of half the length.
        halves = F.zip_with(F.slice(sketch, 1, words), F.slice(sketch, words + 1, words), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) == words, F.col(sketch)).when(F.size(sketch) == 2 * words, halves)

    differing = F.aggregate(
        F.zip_with(folded("a_sketch"), folded("b_sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    few = (100 + percent) * differing <= (100 - percent) * (F.col("a_n_shingles") + F.col("b_n_shingles"))
    # Sketches of still other lengths are not compared.
    return sizes & F.coalesce(few, F.lit(True))


def _beside_pairs(pairs: DataFrame, documents: DataFrame, columns: list[str]) -> DataFrame:
    """The pairs with columns of both documents, named ``a_`` and ``b_``.

    The second document meets its pair where it lies, and travels to the first,
    which is that of many pairs."""
    of = lambda side: [F.col(name).alias(f"{side}_{name}") for name in columns]
    second = documents.join(broadcast_if_small(pairs, MOST_ROWS), F.expr("doc = b")).select("a", "b", *of("b"))
    wanted = pairs.select("a").distinct().withColumnRenamed("a", "wanted")
    first = documents.join(broadcast_if_small(wanted, MOST_ROWS), F.expr("doc = wanted"), "left_semi").select(F.col("doc").alias("a"), *of("a"))
    return second.join(first, "a")


def _compared(length: int, percent: int) -> Callable:
    """Compares the full sets of both texts of each row."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, "b_text"):
            sizes, names = [], []
            for side in ("a_text", "b_text"):
                shingles, rows = shingle_sets(block.column(side), length)
                sizes.append(np.bincount(rows, minlength=len(block)))
                names.append(text_arrays.mix(shingles + text_arrays.mix(rows.astype(np.uint64))))
            shared = np.bincount(rows[np.isin(names[1], names[0])], minlength=len(block))
            linked = 100 * shared >= percent * (sizes[0] + sizes[1] - shared)
            yield pa.RecordBatch.from_arrays([block.column("a"), block.column("b"), pa.array(linked)], names=["a", "b", "linked"])

    return rows_of


def _ngram_counts(texts: DataFrame, length: int) -> np.ndarray:
    """How often n-grams of each counter occur in all texts."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for block in text_arrays.blocks(batches, "text"):
            counts += np.bincount(shingle_sets(block.column("text"), length)[0] & np.uint64(COUNTERS - 1), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])

    found = texts.select("text").mapInArrow(rows_of, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _in_order(shingles: np.ndarray, rows: np.ndarray, n_rows: int, percent: int, counts: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The prefixes of all sets under one order, and their sizes.

    Orders differ in how they sort n-grams of about the same frequency.
    """
    sizes = np.bincount(rows, minlength=n_rows)
    frequency = np.frexp(counts[shingles & np.uint64(COUNTERS - 1)].astype(np.float64))[1]
    names = text_arrays.mix(shingles + np.uint64(number) * np.uint64(0x9E3779B97F4A7C15))
    # Rows are sorted already: one key per row, frequency and name is enough.
    order = np.argsort((rows.astype(np.uint64) << np.uint64(40)) | (frequency.astype(np.uint64) << np.uint64(34)) | (names >> np.uint64(30)))
    places = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # A similar set shares all but so many of a set's n-grams.
    lengths = np.minimum(sizes, sizes - -(-percent * sizes // 100) + 1)
    return shingles[order][places < lengths[rows]], lengths


def _prefixes(length: int, percent: int, counts: np.ndarray) -> Callable:
    seeds = text_arrays.mix(np.array([1, 2], np.uint64))

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, "text"):
            shingles, rows = shingle_sets(block.column("text"), length)
            sizes = np.bincount(rows, minlength=len(block))
            worded = np.flatnonzero(sizes)
            names = np.zeros((2, len(block)), np.uint64)
            for name, seed in zip(names, seeds):
                if len(worded):
                    name[worded] = np.add.reduceat(text_arrays.mix(shingles ^ seed), (np.cumsum(sizes) - sizes)[worded])
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc"), pa.array(sizes), *(pa.array(name.view(np.int64)) for name in names),
                    _lists(*_in_order(shingles, rows, len(block), percent, counts, 0)),
                    _other_orders(shingles, rows, len(block), percent, counts),
                    _sketches(shingles, sizes),
                ],
                names=["doc", "n_shingles", "set_key", "set_check", "prefix", "others", "sketch"],
            )

    return rows_of


def _other_orders(shingles: np.ndarray, rows: np.ndarray, n_rows: int, percent: int, counts: np.ndarray) -> pa.Array:
    """Each set's prefixes under the other orders. Half of a hash is enough to
    tell whether they can meet."""
    orders = [_in_order(shingles, rows, n_rows, percent, counts, 1 + number) for number in range(MORE_ORDERS)]
    # Prefixes lie order by order; each document's are brought together.
    lists = pa.concat_arrays([_lists((names >> np.uint64(32)).astype(np.uint32).view(np.int32), sizes) for names, sizes in orders])
    together = lists.take(pa.array(np.arange(len(lists)).reshape(MORE_ORDERS, -1).T.ravel()))
    return pa.ListArray.from_arrays(pa.array(np.arange(n_rows + 1, dtype=np.int32) * MORE_ORDERS), together)


def _sketches(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Per set, the parity of its n-grams at each of a power of two of bits, in 64-bit words."""
    words = 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    firsts = np.repeat(64 * (np.cumsum(words) - words), sizes)
    bits = (shingles & (np.repeat(64 * words, sizes) - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(firsts + bits, minlength=64 * words.sum()) & 1
    return _lists(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64), words)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    cuts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values))
