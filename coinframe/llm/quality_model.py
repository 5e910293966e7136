"""Quality classifier: a factorisation machine over hashed words and structure.

A document is a sparse vector of hashed words and a few structure measures.
Besides a weight, every feature has a short vector of factors; the dot product
of two features' factors weighs their interaction. All pairs together take
linear time, by ``sum_ij <v_i, v_j> x_i x_j = ((sum v x)^2 - sum (v x)^2) / 2``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinframe.llm import text_arrays
from coinframe.llm.quality_rules import MEASURES, measures

WORD_BUCKETS = 4096
STRUCTURE = (
    "length", "word_length", "symbols", "repeated_lines", "repeated_words",
    "capitals", "lettered", "line_length", "listed_length", "no_length",
)


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw_scores(self, features: np.ndarray, values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
        """Log odds of each row from its sparse entries."""
        total = self.bias + np.bincount(rows, self.weights[features] * values, minlength=n_rows)
        for factor in self.factors.T:
            part = factor[features] * values
            total += (np.bincount(rows, part, minlength=n_rows) ** 2 - np.bincount(rows, part**2, minlength=n_rows)) / 2
        return total


def features_of(texts: pa.Array, n_chars: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse entries ``(feature, value, row)`` of a block of texts.

    Words count by the square root of their frequency, scaled to length one;
    structure measures lie between 0 and 1. ``n_chars`` is the length that the
    document's metadata states, if any.
    """
    data, offsets = text_arrays.flat(texts)
    n_rows = len(offsets) - 1
    starts, ends, rows = text_arrays.word_spans(data, offsets)
    buckets = text_arrays.SpanHasher(data, fold_case=True)(starts, ends) >> np.uint64(52)
    cells, counts = np.unique(rows * WORD_BUCKETS + buckets.astype(np.int64), return_counts=True)
    cell_rows = cells // WORD_BUCKETS
    n_words = np.bincount(rows, minlength=n_rows)
    values = np.sqrt(counts / n_words[cell_rows])

    m = dict(zip(MEASURES, (column.to_numpy().astype(float) for column in measures(texts))))
    share = lambda part, whole: np.minimum(part / np.maximum(whole, 1), 1.0)
    stated = np.full(n_rows, np.nan) if n_chars is None else n_chars.cast(pa.float64()).to_numpy(zero_copy_only=False)
    structure = np.stack(
        [
            np.minimum(np.log1p(m["n_words"]) / 12, 1),
            share(m["word_chars"], 20 * m["n_words"]),
            share(m["n_symbols"], m["n_words"]),
            share(m["n_dup_lines"], m["n_lines"]),
            share(m["n_repeat_words"], m["n_words"]),
            share(m["n_capitals"], m["n_letters"]),
            share(m["n_letters"], m["word_chars"]),
            np.minimum(np.log1p(share(m["n_words"], 1e9) * 1e9 / np.maximum(m["n_lines"], 1)) / 12, 1),
            np.minimum(np.log1p(np.maximum(np.nan_to_num(stated), 0)) / 15, 1),
            np.isnan(stated).astype(float),
        ],
        axis=1,
    )
    at = np.nonzero(structure)
    return (
        np.concatenate((cells % WORD_BUCKETS, WORD_BUCKETS + at[1])),
        np.concatenate((values, structure[at])),
        np.concatenate((cell_rows, at[0])),
    )


def fit(
    labelled: DataFrame,
    text: str = "text",
    label: str = "quality",
    n_chars: str | None = "n_chars",
    sample_rows: int = 8192,
    n_factors: int = 4,
    epochs: int = 12,
    seed: int = 3,
) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled rows, a fixed random choice.

    Features are made where the rows lie; only their sparse entries come to
    the driver. Rows with a null label are left out. Without both labels the
    model scores every text by the share of ones, or 0.5 without any row.
    """
    chosen = labelled.where(F.col(label).isNotNull()).orderBy(F.xxhash64(F.col(text), F.lit(seed))).limit(sample_rows)
    stated = F.lit(None).cast("long") if n_chars is None else F.col(n_chars).cast("long")
    entries = chosen.select(F.col(text).alias("text"), stated.alias("n_chars"), F.col(label).cast("double").alias("label"))

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, "text"):
            features, values, rows = features_of(block.column("text"), block.column("n_chars"))
            order = np.argsort(rows, kind="stable")
            cuts = pa.array(np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(block))))).astype(np.int32))
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x[order].astype(kind))) for x, kind in ((features, np.int32), (values, np.float32))]
            yield pa.RecordBatch.from_arrays([*lists, block.column("label")], names=["features", "values", "label"])

    table = entries.mapInArrow(rows_of, "features array<int>, values array<float>, label double").toArrow().combine_chunks()
    labels = table.column("label").to_numpy()
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(WORD_BUCKETS + len(STRUCTURE)), np.zeros((WORD_BUCKETS + len(STRUCTURE), 0)))
    features, values = (table.column(c).combine_chunks() for c in ("features", "values"))
    cuts = np.concatenate(([0], np.cumsum(features.value_lengths().to_numpy())))
    return _descend(features.flatten().to_numpy(), values.flatten().to_numpy().astype(float), cuts, labels, n_factors, epochs, seed)


def _descend(features, values, cuts, labels, n_factors, epochs, seed) -> FactorisationMachine:
    """Logistic loss by AdaGrad over mini-batches; both labels weigh the same."""
    random = np.random.default_rng(seed)
    size = WORD_BUCKETS + len(STRUCTURE)
    # Column 0 holds the weights, the others the factors.
    table = np.concatenate((np.zeros((size, 1)), random.normal(0, 0.05, (size, n_factors))), axis=1)
    squares, bias, bias_square = np.full_like(table, 1e-6), 0.0, 1e-6
    balance = np.where(labels > 0.5, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 128)):
            lengths = cuts[batch + 1] - cuts[batch]
            rows = np.repeat(np.arange(len(batch)), lengths)
            at = np.repeat(cuts[batch] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            f, x = features[at], values[at]
            model = FactorisationMachine(bias, table[:, 0], table[:, 1:])
            error = (1 / (1 + np.exp(-model.raw_scores(f, x, rows, len(batch)))) - labels[batch]) * balance[batch] / len(batch)
            used, place = np.unique(f, return_inverse=True)
            gradient = np.empty((len(used), table.shape[1]))
            gradient[:, 0] = np.bincount(place, error[rows] * x, minlength=len(used))
            for k in range(1, table.shape[1]):
                part = table[f, k] * x
                sums = np.bincount(rows, part, minlength=len(batch))
                gradient[:, k] = np.bincount(place, error[rows] * x * (sums[rows] - part), minlength=len(used))
            gradient += 1e-5 * table[used]
            squares[used] += gradient**2
            table[used] -= 0.1 * gradient / np.sqrt(squares[used])
            bias_square += error.sum() ** 2
            bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    return FactorisationMachine(float(bias), table[:, 0].copy(), table[:, 1:].copy())


def score(
    documents: DataFrame,
    model: FactorisationMachine,
    doc_id: str = "doc_id",
    text: str = "text",
    n_chars: str | None = "n_chars",
) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row.

    Whole texts are read. Null and empty texts score by their structure alone.
    Ids are passed on as they are; other columns are ignored.
    """
    stated = F.lit(None).cast("long") if n_chars is None else F.col(n_chars).cast("long")
    rows = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"), stated.alias("n_chars"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(_scorer(model), f"`{doc_id}` {kind}, score double")


def _scorer(model: FactorisationMachine) -> Callable:
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_arrays.blocks(batches, "text"):
            raw = model.raw_scores(*features_of(block.column("text"), block.column("n_chars")), len(block))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc"), pa.array(1 / (1 + np.exp(-np.clip(raw, -500, 500))))], names=["doc", "score"]
            )

    return rows_of
