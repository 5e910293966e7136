"""Remove repeated and nearly repeated lines with a deletion-neighbourhood join.

Two lines are near if few enough characters inserted, deleted or replaced turn
one into the other; longer lines may differ in more characters. Of two near
lines, the first or the last characters (their *windows*) differ in at most
half of the edits. Strings that differ in ``d`` edits share one of the strings
left after deleting ``d`` characters. So every window emits all its deletion
variants as hashed keys, windows with an equal variant meet, the edit distance
of their lines is verified, and the earliest line stays.

Most lines have no near one. Those whose windows share no piece with another
line's are left out before any variant is made. Everything is a DataFrame
expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinframe.operators.joins import broadcast_if_small
from coinframe.sources import workspace

NEAR = ((20, 1), (40, 3))
"""Least length in characters, and edits that lines from that length on may differ in.

One character makes another word or number of a short line, so those must be equal."""
MOST_ROWS = 1_000_000
"""Line numbers and keys are sent to every task up to this many (32 MB), beyond it they are shuffled."""
MOST_VARIANTS = 80
"""Deletion variants of a window. Longer windows meet less often by chance."""

LETTERS = "aeinorst"
"""Frequent letters, counted to tell lines apart before their edit distance is taken."""


class LineClass(NamedTuple):
    """Lines of which the shorter has ``least`` to ``below - 1`` characters."""

    least: int
    below: int
    edits: int
    window: int

    @property
    def deletions(self) -> int:
        """Most edits in one of the two windows; lines too short for windows all meet."""
        return self.edits // 2 if self.window else 0


def repeated_lines(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", near: Sequence[tuple[int, int]] = NEAR
) -> DataFrame:
    """``doc`` and ``place`` of every line that equals or is near an earlier one.

    Lines are compared in lower case, without outer spaces. ``near`` gives the
    edits allowed from each length on, rising with it; the shorter of two lines
    decides. Lines below the least length go only if they equal an earlier one.

    Lines are ordered by document id, then place. The first of equal lines
    stays unless an earlier line is near it. Blank lines always stay, as do
    the lines of rows with a null id or text. Rows with equal ids are read as
    one document, so equal lines at the same place do not remove each other.
    """
    classes = _classes(near)
    spark = documents.sparkSession
    lines = _lines(documents.where(F.col(doc_id).isNotNull()), doc_id, text)
    hashed = workspace.materialize(
        lines.select(
            "doc", "place", F.xxhash64("line").alias("hash"), F.crc32(F.col("line").cast("binary")).alias("check"),
            F.array(*[F.when(_in_class(c), key) for c in classes for side in (0, 1) for key in _piece_keys(c, side, "line")]).alias("pieces"),
        ),
        workspace.fresh_dir(spark, "line-hashes"),
    )
    same = ["hash", "check"]
    firsts = workspace.materialize(
        hashed.groupBy(*same).agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("copies")),
        workspace.fresh_dir(spark, "distinct-lines"),
    )
    copies = hashed.join(firsts.where("copies > 1"), same).where("struct(doc, place) > first").select("doc", "place")

    pieces = hashed.select("hash", F.explode("pieces").alias("piece")).where("piece IS NOT NULL")
    shared = pieces.groupBy("piece").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high")
    shared = workspace.materialize(shared.select("piece"), workspace.fresh_dir(spark, "shared-pieces"))
    met = pieces.join(broadcast_if_small(shared, MOST_ROWS), "piece", "left_semi").select("hash").distinct()
    places = workspace.materialize(
        firsts.join(met, "hash", "left_semi").select("first.*").toDF("d", "p"), workspace.fresh_dir(spark, "lines-with-shared-pieces")
    )
    counts = [F.expr(f"length - char_length(replace(line, '{letter}', ''))").alias(f"n_{letter}") for letter in LETTERS]
    candidates = workspace.materialize(
        lines.join(broadcast_if_small(places, MOST_ROWS), F.expr("doc = d AND place = p"), "left_semi")
        .select(F.struct("doc", "place").alias("first"), "line", "length", *counts),
        workspace.fresh_dir(spark, "candidate-lines"),
    )
    held, sought = _meetings(candidates, classes)
    sought = sought.join(held.groupBy("key").agg(F.min("first").alias("lowest")), "key").where("lowest < first")
    sought = workspace.materialize(sought.select("key", "first", "edits"), workspace.fresh_dir(spark, "lines-with-earlier-ones"))
    later = sought.join(candidates, "first").alias("later")
    earlier = held.join(sought.select("key").distinct(), "key", "left_semi").join(candidates, "first").alias("earlier")
    # An edit takes one character away and adds another, so few edits leave few letters' counts changed.
    changed = " + ".join(f"abs(later.n_{letter} - earlier.n_{letter})" for letter in LETTERS)
    is_near = F.expr(
        "later.key = earlier.key AND earlier.first < later.first AND abs(later.length - earlier.length) <= later.edits"
        f" AND {changed} <= 2 * later.edits AND levenshtein(later.line, earlier.line, later.edits) >= 0"
    )
    found = later.join(earlier, is_near, "left_semi")
    return copies.union(found.select("first.doc", "first.place")).distinct()


def _classes(near: Sequence[tuple[int, int]]) -> list[LineClass]:
    """Length classes, each twice as long as the one before while windows grow."""
    near = sorted(near)
    if not near or any(edits < 1 for _, edits in near) or [edits for _, edits in near] != sorted(edits for _, edits in near):
        raise ValueError(f"near must name edits that are positive and never fall with the length, not {near}")
    starts = []
    for (least, edits), (end, _) in zip(near, [*near[1:], (None, None)]):
        longest = max(size for size in range(edits // 2 + 1, MOST_VARIANTS + 1) if comb(size, edits // 2) <= MOST_VARIANTS)
        while end is None or least < end:
            starts.append((least, edits, min(least // 2, longest) if least // 2 > edits // 2 else 0))
            if least // 2 >= longest:
                break
            least *= 2
    ends = [least for least, _, _ in starts[1:]] + [2**31 - 1]
    return [LineClass(least, below, edits, window) for (least, edits, window), below in zip(starts, ends)]


def _in_class(c: LineClass) -> Column:
    """Whether a line can be in a near pair of the class, as its longer line too."""
    return (F.col("length") >= c.least) & (F.col("length") < min(c.below + c.edits, 2**31 - 1))


def _piece_keys(c: LineClass, side: int, text: str) -> list[Column]:
    """Keys of which near windows share at least one, from the window itself or
    from its line. Side 0 is the first characters, side 1 the last.

    A window with ``d`` edits, cut into ``d + 1`` pieces, keeps one piece whole,
    moved by at most ``d`` places. A little shorter and taken from each of
    ``d + 1`` places, the pieces of both windows have one in common.
    """
    size = c.window // (c.deletions + 1)
    cuts = [(0, 0, size)]
    for piece in range(1, c.deletions + 1):
        cuts += [(piece, piece * size + place, max(size - c.deletions, 0)) for place in range(c.deletions + 1)]
    return [
        F.xxhash64(F.lit(c.least), F.lit(piece), F.lit(side), F.substring(text, -(start + length) if side else start + 1, length))
        for piece, start, length in cuts
    ]


def _meetings(lines: DataFrame, classes: Sequence[LineClass]) -> tuple[DataFrame, DataFrame]:
    """Keys under which each line can be found, and those under which it looks
    for near ones, as rows ``(key, first, edits)``.

    A line is found under each of its windows. It looks under the same and under
    those that share a variant; since these differ in a few characters only,
    their number is bounded whatever the number of lines. A key also holds the
    line's length, give or take the edits.
    """
    sides = [
        F.when(_in_class(c), F.struct(
            F.lit(2 * number + side).alias("kind"), F.lit(c.edits).alias("edits"), F.lit(c.deletions).alias("deletions"),
            F.substring("line", -c.window if side else 1, c.window).alias("window"),
        ))
        for number, c in enumerate(classes) for side in (0, 1)
    ]
    placed = lines.select("first", "length", "line", F.explode(F.array(*sides)).alias("side")).where("side IS NOT NULL")
    placed = placed.select("first", "length", "side.*").withColumn("name", F.xxhash64("kind", "window"))
    pairs = _near_windows(placed.where("deletions > 0").select("name", "kind", "deletions", "window").distinct(), classes)
    pairs = workspace.materialize(pairs, workspace.fresh_dir(lines.sparkSession, "near-windows"))
    both_ways = pairs.toDF("name", "other").union(pairs.select("high", "low"))
    near = placed.join(both_ways, "name").select("first", "length", "edits", F.col("other").alias("name"))
    width = 4 * (F.col("edits") + 1)
    range_of = lambda length: F.floor(length / width)
    row = (F.xxhash64("name", "range").alias("key"), "first", "edits")
    held = placed.withColumn("range", range_of(F.col("length"))).select(*row)
    ranges = F.sequence(range_of(F.col("length") - F.col("edits")), range_of(F.col("length") + F.col("edits")))
    sought = placed.select(*near.columns).unionByName(near).withColumn("range", F.explode(ranges)).select(*row)
    return held, sought


def _near_windows(windows: DataFrame, classes: Sequence[LineClass]) -> DataFrame:
    """Names ``low`` and ``high`` of different windows that share a deletion variant."""
    pieces = F.coalesce(*[
        F.when(F.col("kind") == 2 * number + side, F.array(*_piece_keys(c, side, "window")))
        for number, c in enumerate(classes) for side in (0, 1)
    ])
    windows = workspace.materialize(windows.withColumn("pieces", pieces), workspace.fresh_dir(windows.sparkSession, "windows"))
    pieces = windows.select("name", F.explode("pieces").alias("piece"))
    shared = pieces.groupBy("piece").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low < high")
    variants = windows.join(pieces.join(shared, "piece").select("name").distinct(), "name")
    for count in range(max(c.deletions for c in classes)):
        places = F.when(F.col("deletions") > count, F.sequence(F.lit(1), F.char_length("window"))).otherwise(F.array(F.lit(0)))
        variants = variants.withColumn("at", F.explode(places)).selectExpr(
            "name", "kind", "deletions",
            "CASE WHEN at > 0 THEN concat(substring(window, 1, at - 1), substring(window, at + 1)) ELSE window END AS window",
        )
    variants = variants.select("name", F.xxhash64("kind", "window").alias("variant"))
    equal = F.expr("a.variant = b.variant AND a.name < b.name")
    return variants.alias("a").join(variants.alias("b"), equal).select(F.col("a.name").alias("low"), F.col("b.name").alias("high")).distinct()


def _lines(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lines that are not blank, as they are compared, with their length in characters."""
    split = documents.select(F.col(doc_id).cast("long").alias("doc"), F.posexplode(F.split(F.lower(F.col(text)), "\n")).alias("place", "line"))
    trimmed = split.where("trim(line) != ''").withColumn("line", F.trim("line"))
    return trimmed.withColumn("length", F.char_length("line"))


def remove_repeated_lines(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", near: Sequence[tuple[int, int]] = NEAR
) -> DataFrame:
    """The documents without the lines of :func:`repeated_lines`.

    Every row and column stays; ``text`` keeps its other lines in order. A text
    that loses all its lines is empty, and a null one stays null.
    """
    removed = repeated_lines(documents, doc_id, text, near).groupBy("doc").agg(F.collect_list("place").alias("removed places"))
    removed = workspace.materialize(
        removed.withColumnRenamed("doc", "removed from"), workspace.fresh_dir(documents.sparkSession, "removed-lines")
    )
    n_places = removed.agg(F.sum(F.size("removed places"))).first()[0] or 0
    joined = documents.join(
        broadcast_if_small(removed, MOST_ROWS, known_rows=n_places), F.col(f"`{doc_id}`").cast("long") == F.col("removed from"), "left"
    )
    places = F.col("removed places")
    kept = F.array_join(F.filter(F.split(F.col(f"`{text}`"), "\n"), lambda _, place: ~F.array_contains(places, place)), "\n")
    rebuilt = F.when(places.isNull(), F.col(f"`{text}`")).otherwise(kept)
    return joined.select(*[rebuilt.alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns])
