"""Approximate nearest neighbours by learned partitions.

A bounded sample gives a neighbour graph, which is cut into parts of equal
size that keep neighbours together. A small network then learns the part of a
vector. It assigns every row to its most probable part, and routes a query to
several: the query is compared exactly with all rows of those parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinframe.sources import workspace

BLOCK_ROWS = 2048


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer; ``probabilities`` are up to a factor."""

    hidden: np.ndarray
    output: np.ndarray

    def scores(self, units: np.ndarray) -> np.ndarray:
        ones = np.ones((len(units), 1))
        inner = np.maximum(np.concatenate((units, ones), axis=1) @ self.hidden, 0)
        return np.concatenate((inner, ones), axis=1) @ self.output


def neighbour_graph(units: np.ndarray, k: int, first: int | None = None) -> np.ndarray:
    """Indices of the ``k`` nearest other rows of each row, or of the first rows only."""
    first = len(units) if first is None else first
    found = np.empty((first, k), np.int64)
    for start in range(0, first, 512):
        near = units[start : min(start + 512, first)] @ units.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
        found[start : start + 512] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return found


def balanced_parts(units: np.ndarray, graph: np.ndarray, n_parts: int, sweeps: int = 12) -> np.ndarray:
    """Cut a neighbour graph into parts of equal size with few edges between them.

    Starts from median splits along principal directions. Each sweep moves
    nodes towards the part of most of their neighbours; parts that grow get a
    price that turns the least attached nodes away, until sizes are even.
    """
    order, groups = np.arange(len(units)), [np.arange(len(units))]
    while len(groups) < n_parts:
        group = max(groups, key=len)
        groups = [g for g in groups if g is not group]
        rows = units[group] - units[group].mean(axis=0)
        direction = np.linalg.eigh(rows.T @ rows)[1][:, -1]
        order = group[np.argsort(rows @ direction, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    parts = np.empty(len(units), np.int64)
    for number, group in enumerate(groups):
        parts[group] = number
    size = len(units) / n_parts
    prices = np.zeros(n_parts)
    for _ in range(sweeps):
        pull = np.zeros((len(units), n_parts))
        np.add.at(pull, (np.repeat(np.arange(len(units)), graph.shape[1]), parts[graph].ravel()), 1)
        np.add.at(pull, (graph.ravel(), np.repeat(parts, graph.shape[1])), 1)
        pull[np.arange(len(units)), parts] += 0.5
        for step in range(60):
            parts = np.argmax(pull - prices, axis=1)
            excess = np.bincount(parts, minlength=n_parts) / size - 1
            if np.abs(excess).max() < 0.1:
                break
            prices += excess * graph.shape[1] / (4 + step)
    return parts


def learn(units: np.ndarray, n_parts: int, k: int = 10, hidden: int = 96, epochs: int = 15, seed: int = 1) -> Router:
    """Partition a sample of unit vectors and fit the router to it.

    Targets are soft: a vector belongs to the parts of its neighbours in
    proportion, so that routing follows where neighbours are.
    """
    graph = neighbour_graph(units, min(k, len(units) - 1))
    parts = balanced_parts(units, graph, n_parts)
    targets = np.zeros((len(units), n_parts))
    np.add.at(targets, (np.repeat(np.arange(len(units)), graph.shape[1]), parts[graph].ravel()), 0.5 / graph.shape[1])
    targets[np.arange(len(units)), parts] += 0.5
    random = np.random.default_rng(seed)
    shapes = ((units.shape[1] + 1, hidden), (hidden + 1, n_parts))
    weights = [random.normal(0, (2 / a) ** 0.5, (a, b)) for a, b in shapes]
    means, squares, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for epoch in range(epochs):
        for batch in np.array_split(random.permutation(len(units)), max(1, len(units) // 256)):
            given = np.concatenate((units[batch], np.ones((len(batch), 1))), axis=1)
            inner = np.maximum(given @ weights[0], 0)
            inner_one = np.concatenate((inner, np.ones((len(batch), 1))), axis=1)
            raw = inner_one @ weights[1]
            odds = np.exp(raw - raw.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - targets[batch]) / len(batch)
            back = (error @ weights[1][:-1].T) * (inner > 0)
            step += 1
            for i, gradient in enumerate((given.T @ back, inner_one.T @ error)):
                means[i] += 0.1 * (gradient - means[i])
                squares[i] += 0.001 * (gradient**2 - squares[i])
                rate = 0.01 * (1 - epoch / epochs) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                weights[i] -= rate * means[i] / (np.sqrt(squares[i]) + 1e-8)
    return Router(*weights)


def _vectors(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimension)


def _packed(router: Router | None, dimension: int, probes: int) -> Callable:
    """Rows grouped by part into blocks of ids and vectors."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                ids, vectors = batch.column("id").to_numpy(), _vectors(batch.column("vector"), dimension)
                if router is None:
                    parts = np.zeros((len(ids), 1), np.int64)
                else:
                    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                    parts = np.argsort(-router.scores(units), axis=1, kind="stable")[:, :probes]
                for part in np.unique(parts):
                    rows = np.flatnonzero((parts == part).any(axis=1))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([part], pa.int32()),
                            pa.array([len(rows)], pa.int64()),
                            pa.array([ids[rows].astype(np.int64).tobytes()]),
                            pa.array([vectors[rows].tobytes()]),
                        ],
                        names=["part", "size", "ids", "vectors"],
                    )

    return rows_of


def _merged() -> Callable:
    """Join neighbouring blocks of one part, up to ``BLOCK_ROWS`` rows each."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, part = [], 0, None

        def block() -> pa.RecordBatch:
            ids, vectors = (b"".join(x) for x in zip(*held))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([size], pa.int64()), pa.array([ids]), pa.array([vectors])],
                names=["part", "size", "ids", "vectors"],
            )

        for batch in batches:
            for number, rows, ids, vectors in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (number != part or size + rows > BLOCK_ROWS):
                    yield block()
                    held, size = [], 0
                held.append((ids, vectors))
                part, size = number, size + rows
        if held:
            yield block()

    return rows_of


def _blocks_of(rows: DataFrame, packer: Callable, per_part: float) -> DataFrame:
    """Rows as blocks by part. Parts that hold many rows are dealt out over
    several tasks, so that a part with a large share of all rows is no burden."""
    schema = "part int, size long, ids binary, vectors binary"
    deals = int(per_part // BLOCK_ROWS) + 1
    packed = rows.mapInArrow(packer, schema)
    return packed.repartition("part", F.pmod(F.xxhash64("ids"), F.lit(deals))).sortWithinPartitions("part").mapInArrow(_merged(), schema)


def probes_needed(router: Router, sample: np.ndarray, held_out: np.ndarray, recall: float) -> int:
    """Most probable parts a query must search to meet ``recall``, measured on
    held-out queries against the whole sample."""
    graph = neighbour_graph(np.concatenate((held_out, sample)), min(5, len(sample) - 1), len(held_out))
    order = np.argsort(-router.scores(held_out), axis=1)
    place = np.argsort(order, axis=1)
    parts = np.argmax(router.scores(np.concatenate((held_out, sample))), axis=1)
    found = np.sort(place[np.arange(len(held_out))[:, None], parts[graph]].ravel())
    return int(found[min(len(found) - 1, int(np.ceil(recall * len(found))))]) + 1


def _compare(k: int, dimension: int) -> Callable:
    """The ``k`` nearest rows of a block for each query of another block."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, queries, ids, vectors in zip(*(batch.column(i) for i in range(4))):
                query_ids, ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (query_ids, ids))
                queries, vectors = (np.frombuffer(x.as_buffer(), np.float64).reshape(-1, dimension) for x in (queries, vectors))
                # Row-wise sums give equal vectors bit-equal scores, so ties are true ties.
                norms = np.sqrt(np.einsum("nd,nd->n", vectors, vectors))
                for start in range(0, len(queries), 128):
                    part = queries[start : start + 128]
                    scores = np.einsum("qd,nd->qn", part, vectors)
                    scores /= np.sqrt(np.einsum("qd,qd->q", part, part))[:, None] * norms
                    scores[query_ids[start : start + 128, None] == ids] = -np.inf
                    kept = min(k, len(ids))
                    floor = -np.partition(-scores, kept - 1, axis=1)[:, kept - 1 : kept]
                    at, row = np.nonzero((scores >= floor) & (scores > -np.inf))
                    order = np.lexsort((ids[row], -scores[at, row], at))
                    at, row = at[order], row[order]
                    place = np.arange(len(at)) - np.searchsorted(at, at)
                    at, row = at[place < k], row[place < k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[start + at]), pa.array(ids[row]), pa.array(scores[at, row])],
                        names=["query_id", "id", "score"],
                    )

    return rows_of


def nearest(
    rows: DataFrame,
    queries: Column,
    id_column: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    recall: float = 0.95,
    part_rows: int = 64,
    most_parts: int = 256,
    sample_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` nearest rows by cosine for each row that ``queries`` selects.

    Every row but the query itself is a candidate. Returns ``query_id``,
    ``rank`` from 1, the neighbour's id and ``score``, the cosine in double
    precision; ties go to the smaller id. The router is fitted on at most
    ``sample_rows`` rows; all rows are indexed. A query searches as many of
    its most probable parts as held-out rows of the sample need for ``recall``.

    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part, nor do rows with a null id. Repeated
    ids count as one row with several vectors, none a candidate for another.
    """
    spark = rows.sparkSession
    values = F.col(vector).cast("array<double>")
    usable = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(values, lambda x: x != 0)
    valid = rows.where(F.col(id_column).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"), values.alias("vector"), queries.alias("asked")
    )
    lengths = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if lengths is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{id_column}` long, score double")
    dimension, n_rows = lengths["size"], lengths["count"]
    valid = valid.where(F.size("vector") == dimension)
    sample = valid.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    vectors = _vectors(sample.column("vector").combine_chunks(), dimension)
    n_parts = int(min(most_parts, max(1, n_rows // part_rows), max(1, len(vectors) // 64)))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    held_out = min(1000, len(units) // 8)
    router = learn(units[held_out:], n_parts) if n_parts > 1 else None
    probes = probes_needed(router, units[held_out:], units[:held_out], recall) if router else 1
    index = workspace.materialize(
        _blocks_of(valid.select("id", "vector"), _packed(router, dimension, 1), n_rows / n_parts),
        workspace.fresh_dir(spark, "vector-index"),
    )
    # Probe enough parts to hold k candidates even where the smallest come first.
    sizes = sorted(r["rows"] for r in index.groupBy("part").agg(F.sum("size").alias("rows")).collect())
    sizes = [0] * (n_parts - len(sizes)) + sizes
    enough = next((i + 1 for i in range(n_parts) if sum(sizes[: i + 1]) > k), n_parts)
    probes = max(enough, probes)
    asked = _blocks_of(
        valid.where("asked").select("id", "vector"), _packed(router, dimension, probes), n_rows / n_parts
    )
    pairs = asked.select("part", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).join(
        index.select("part", "ids", "vectors"), "part"
    )
    found = pairs.select("query_ids", "queries", "ids", "vectors").mapInArrow(
        _compare(k, dimension), "query_id long, id long, score double"
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
