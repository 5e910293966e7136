"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words. Every document first gets the
whole copies that are certain at its source's rate. The fraction that remains
is its inclusion probability for one more copy: documents are ranked by the
random odds ``u / (1 - u)`` divided by their inclusion odds, and the lowest
are taken until the source's target is met. A document that would overshoot is
passed over and the ranking goes on below it. Last, the few documents at the
border are chosen anew, so that their words come closest to what is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinframe.operators import joins
from coinframe.sources import workspace

WEIGHTS = (5, 2, 1)
BINS = 1 << 16
BORDER = 8
"""Documents on either side of a source's border that are chosen anew."""


def n_words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Word targets from rows ``(source, source_size)``, one per source.

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` times all words. No target exceeds ``most`` times its source; the
    excess goes to the others by weight. ``share`` may not exceed ``most``.
    """
    if not 0 <= share <= most:
        raise ValueError(f"share must lie between 0 and most ({most}), not {share}")
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (order % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    # Sources reach their cap in order of cap / weight. A source is capped if the
    # level that the sources from it on would share lies above that ratio.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    total = share * F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levelled = weighed.withColumn("level", level).withColumn("place", F.row_number().over(by_cap))
    uncapped = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))
    shared = F.min(uncapped).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(shared * F.col("weight"), F.col("cap")))
    return levelled.select("source", "source_size", target.alias("target"))


def draw(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    preference: Column | None = None,
) -> DataFrame:
    """Draw the mix: one row per source that says which of its documents it takes.

    Columns: ``source``, ``source_size``, ``target``, ``whole`` (copies of every
    document), ``part`` (probability of one more), ``cut`` (the last document
    taken in rank order), ``limit`` (the size up to which later ones are taken),
    ``last`` (the last of those) and ``changed`` (the documents at the border for
    which the opposite holds). :func:`copies` applies it.
    """
    spark = documents.sparkSession
    rows = workspace.materialize(
        documents.select(
            F.col(doc_id).cast("long").alias("doc"),
            F.col(source).alias("source"),
            n_words(text).alias("size"),
            (F.lit(1.0) if preference is None else preference.cast("double")).alias("preference"),
        ),
        workspace.fresh_dir(spark, "mix-sizes"),
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    recipe = workspace.materialize(
        targets.withColumn("whole", F.floor(rate)).withColumn("part", rate - F.col("whole")),
        workspace.fresh_dir(spark, "mix-recipe"),
    )
    wanted = F.col("part") * F.col("source_size")
    ranked = (
        _of_source(rows, recipe.where("part > 0").withColumn("wanted", wanted), "inner")
        .withColumn("rank", rank("doc", "part", seed, F.col("preference")))
        .select("source", "doc", "size", "wanted", "rank", F.floor(F.col("rank") * BINS).alias("bin"))
    )
    cuts = workspace.materialize(_cuts(ranked).select("source", "cut", (F.col("wanted") - F.col("cut.met")).alias("limit")), workspace.fresh_dir(spark, "mix-cuts"))
    below = _of_source(ranked.drop("wanted"), cuts, "inner").where((_key() > _place("cut")) & (F.col("size") <= F.col("limit")))
    below = below.withColumnRenamed("limit", "wanted")
    # Where all that fits is taken, the second cut lies below every rank.
    everything = F.struct(F.lit(2.0).alias("rank"), F.lit(None).cast("long").alias("doc"), F.sum("size").alias("met"))
    fits = below.groupBy("source").agg(everything.alias("all"))
    second = _of_source(fits, _cuts(below).select("source", F.col("cut").alias("last"))).select("source", F.coalesce("last", "all").alias("last"))
    recipe = workspace.materialize(_of_source(_of_source(recipe, cuts), second), workspace.fresh_dir(spark, "mix-borders"))
    return workspace.materialize(_of_source(recipe, _changed_at_border(ranked, recipe)), workspace.fresh_dir(spark, "mix-recipe"))


def _cuts(ranked: DataFrame) -> DataFrame:
    """Per source the last document, by rank, up to which no more words lie than
    ``wanted``, and how many these are."""
    # A source meets its target in one bin of ranks; only that bin is sorted.
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        ranked.groupBy("source", "wanted", "bin")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where("before <= wanted AND wanted < before + words")
        .select("source", F.col("bin").alias("last_bin"), "before")
    )
    upto = Window.partitionBy("source").orderBy("rank", "doc")
    last_bin = (
        _of_source(ranked, bins, "inner").where("bin = last_bin")
        .groupBy("source", "wanted", "last_bin", "before", "rank", "doc").agg(F.sum("size").alias("size"))
        .withColumn("met", F.col("before") + F.sum("size").over(upto))
    )
    start = F.struct((F.col("last_bin") / F.lit(float(BINS))).alias("rank"), F.lit(None).cast("long").alias("doc"), F.col("before").alias("met"))
    taken = F.max(F.when(F.col("met") <= F.col("wanted"), F.struct("rank", "doc", "met")))
    return last_bin.groupBy("source", "wanted").agg(F.greatest(taken, F.max(start)).alias("cut"))


def _changed_at_border(ranked: DataFrame, recipe: DataFrame) -> DataFrame:
    """Per source, the documents at the border to take or leave against the rule."""
    rows = _of_source(ranked.where("doc IS NOT NULL AND size > 0").drop("wanted"), recipe, "inner")
    rows = rows.withColumn("taken", _taken(F.col("size")))
    nearest = F.when(F.col("taken"), -F.col("rank")).otherwise(F.col("rank"))
    place = F.row_number().over(Window.partitionBy("source", "taken").orderBy(nearest, "doc"))
    missing = F.col("limit") - F.coalesce("last.met", F.lit(0))
    border = rows.withColumn("place", place).where(F.col("place") <= BORDER).select(
        "source", missing.alias("missing"), F.struct("taken", "place", "doc", "size").alias("row")
    )
    lists = border.groupBy("source", "missing").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    lists = lists.select("source", "missing", *(F.col(f"rows.{name}").alias(name) for name in ("taken", "doc", "size")))
    return lists.mapInArrow(_best_changes, "source string, changed array<long>")


def _best_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of all subsets of a source's border, the one whose change of the taken
    words comes closest to what is missing; of equals, the smallest."""
    for batch in batches:
        changed = []
        for row in batch.select(["missing", "taken", "doc", "size"]).to_pylist():
            sums, numbers = np.zeros(1), np.zeros(1, np.int64)
            for taken, size in zip(row["taken"], row["size"]):
                sums = np.concatenate((sums, sums + (-size if taken else size)))
                numbers = np.concatenate((numbers, numbers + 1))
            best = int(np.lexsort((numbers, np.abs(sums - row["missing"])))[0])
            changed.append([doc for place, doc in enumerate(row["doc"]) if best >> place & 1])
        yield pa.RecordBatch.from_arrays([batch.column("source"), pa.array(changed, pa.list_(pa.int64()))], names=["source", "changed"])


def rank(doc: str, part: str, seed: int, preference: Column) -> Column:
    """Random odds over inclusion odds, folded into 0 to 1 with its order kept."""
    # 52 random bits; the half keeps u strictly between 0 and 1.
    u = (F.shiftrightunsigned(F.xxhash64(F.col(doc), F.lit(seed)), 12) + F.lit(0.5)) / F.lit(2.0**52)
    # q / (1 + q) for q = u / (1 - u) / (part / (1 - part)), free of zero divisors.
    random = u * (1 - F.col(part))
    return random / (random + (1 - u) * F.col(part) * preference)


def copies(
    documents: DataFrame,
    drawn: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    seed: int = 7,
    preference: Column | None = None,
    text: str = "text",
) -> DataFrame:
    """Copies that a drawn mix takes of each document: the input's columns in a
    struct ``document``, with ``source_size``, ``target`` and ``copies``.

    Only the recipe, one row per source, is joined, so texts stay where they
    are. Null ids share one draw, as do other equal ids; a null source is a
    source of its own.
    """
    given = F.lit(1.0) if preference is None else preference.cast("double")
    rows = documents.select(
        F.struct("*").alias("document"), F.col(text).alias("text"), F.col(doc_id).cast("long").alias("doc"), F.col(source).alias("source"), given.alias("preference")
    )
    rows = _of_source(rows, drawn).withColumn("rank", rank("doc", "part", seed, F.col("preference")))
    changed = F.coalesce(F.array_contains("changed", F.col("doc")), F.lit(False))
    extra = F.coalesce((F.col("part") > 0) & (_taken(n_words("text")) != changed), F.lit(False))
    return rows.select("document", "source_size", "target", (F.col("whole") + extra.cast("long")).alias("copies"))


def _key() -> Column:
    return F.struct("rank", "doc")


def _place(cut: str) -> Column:
    return F.struct(f"{cut}.rank", f"{cut}.doc")


def _taken(size: Column) -> Column:
    """Whether the rule takes a row. Only rows between both cuts need their size."""
    between = F.col("last").isNotNull() & (_key() <= _place("last"))
    return F.when(F.col("cut").isNull(), False).when(_key() <= _place("cut"), True).when(between, size <= F.col("limit")).otherwise(False)


def _of_source(rows: DataFrame, facts: DataFrame, how: str = "left") -> DataFrame:
    """Join per-source facts; a null source matches itself."""
    facts = joins.broadcast_if_small(facts.withColumnRenamed("source", "same_source"))
    return rows.join(facts, F.expr("source <=> same_source"), how).drop("same_source")


def mix(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged.

    See :func:`draw` for the options. Nulls, ties and repeated rows are treated
    as in :func:`copies`; an empty table gives an empty one.
    """
    drawn = draw(documents, doc_id, text, source, **options)
    chosen = {k: options[k] for k in ("seed", "preference") if k in options}
    return (
        copies(documents, drawn, doc_id, source, text=text, **chosen)
        .where("copies > 0")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("document.*")
    )
