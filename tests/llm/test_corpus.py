"""Scoring, mixing, encoding, archiving and search operators."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from coinframe.llm import byte_bpe, learned_partitions, mixing, quality_model, quality_rules, warc
from coinframe.llm.loser_tree import merge_sorted

WORD = r"[^\x20\x09-\x0D]+"
TEXTS = [
    None, "", " \n\t", "one", "a b a b a b\na b a b a b\n\nend", "É # ü|ber\x0b<tag>\r\nÉ # ü|ber\r\nx",
    "same line\nsame line\nsame line ", "\nA\n\nA\n", "word " * 60, "x" * 5000,
]


def test_rule_measurements(spark):
    rows = quality_rules.ledger(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        words = re.findall(WORD, text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected, text
        assert bool(row.failed_rules & 1) == (len(words) < 50)


def test_lines_whose_difference_cancels_out_modulo_a_power_of_two(spark):
    """Made-up lines in the Thue-Morse pattern, which polynomial hashes modulo 2**64 take for equal."""
    ones = [bin(i).count("1") % 2 for i in range(2048)]
    line, other = ("".join("ab"[one ^ swap] for one in ones) for swap in (0, 1))
    row = quality_rules.ledger(spark.createDataFrame([(1, f"{line}\n{other}\n{line}")], "doc_id long, text string")).first()
    assert (row.n_dup_lines, row.n_repeat_words) == (1, 0)


def test_stored_ledger_keeps_all_columns(spark, scratch):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "failed_rules long, text string, n_words string")
    stored = quality_rules.judged(documents, scratch)
    assert stored.columns == [*documents.columns, quality_rules.LEDGER]
    expected = {r.doc_id: tuple(r)[1:] for r in quality_rules.ledger(documents.withColumnRenamed("failed_rules", "doc_id")).collect()}
    assert {r[0]: tuple(r[3]) for r in stored.collect()} == expected
    assert quality_rules.keep_good(documents.limit(0)).collect() == []


def test_policies_and_ablation(spark):
    rows = quality_rules.ledger(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"))
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words long")
    kept = quality_rules.keep_good(documents, "v1")
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows.where(quality_rules.passes("v1")).collect()}
    failed = {r.rule: r.failed for r in quality_rules.ablation(rows, "v1").collect()}
    assert failed["too_few_words"] == 9 and set(failed) == set(quality_rules.POLICIES["v1"])


def test_targets_share_the_excess_by_weight(spark):
    sizes = {"a": 10, "b": 1000, "c": 1000, None: 500}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * 2510)
    assert all(targets[s] <= 2 * sizes[s] + 1e-9 for s in sizes)
    # Weights 5, 2, 1, 5: a and null reach their caps, b and c split the rest 2 to 1, b up to its cap.
    assert targets["a"] == 20 and targets[None] == 1000 and targets["b"] > targets["c"]


def test_mix_meets_targets(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice(["a", "b", "c", None])) for i in range(800)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.draw(documents)
    taken = mixing.copies(documents, drawn).select("document.*", "target", "copies", mixing.n_words("document.text").alias("size")).collect()
    assert len(taken) == 800 and {r.copies for r in taken} <= {0, 1, 2}
    for source in ("a", "b", "c", None):
        own = [r for r in taken if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 60
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r.copies for r in taken if r.copies})


def test_small_and_uneven_sources_meet_their_targets(spark):
    """Sources of ten documents, and one in which a single document holds most words."""
    draw = random.Random(2)
    rows = [(i, "w " * draw.randint(200, 900), f"s{i % 12}") for i in range(120)]
    rows += [(1000 + i, "w " * 30, "uneven") for i in range(400)] + [(2000, "w " * 9000, "uneven"), (None, "w w", "s1"), (None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    preference = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    for seed in range(3):
        drawn = mixing.draw(documents, seed=seed, preference=preference)
        taken = mixing.copies(documents, drawn, seed=seed, preference=preference).select("document.*", "target", "copies").collect()
        for source in {r.source for r in taken if r.source}:
            own = [r for r in taken if r.source == source]
            words = sum(r.copies * len((r.text or "").split()) for r in own)
            assert abs(words - own[0].target) <= 0.01 * own[0].target, (source, words, own[0].target)


def test_preferred_documents_are_drawn_more_often(spark):
    documents = spark.range(4000).selectExpr("id AS doc_id", "'w w w' AS text", "'one' AS source")
    preference = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    drawn = mixing.draw(documents, share=0.5, preference=preference)
    taken = mixing.copies(documents, drawn, preference=preference).where("copies > 0").select("document.doc_id").collect()
    even = sum(r.doc_id % 2 == 0 for r in taken)
    assert len(taken) == 2000 and 1150 < even < 1400


def test_encoding_equals_the_reference_tokenizer(spark):
    path = byte_bpe.ranks_file()
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    draw = random.Random(1)
    pieces = [" ", "  ", "\n", "\t", "a", "B", "'s", "'ll", "1", "é", "日", "😀", "　", "\x1c", "\x85", "!", "...", "\r\n", "ß", "<|endoftext|>"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 30))) for _ in range(3000)] + [None, "", "ab " * 20_000]
    encoded = byte_bpe.encode(spark.createDataFrame(list(enumerate(texts)), "ids long, text string"), path)
    rows = byte_bpe.decode(encoded, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.ids] or ""
        assert row.token_ids == reference.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    spelled = byte_bpe.encode(spark.createDataFrame(list(enumerate(texts)), "ends long, text string"), path, ends="ends", confirm=True).collect()
    spellings = byte_bpe.read_spellings(path)
    for row in spelled:
        starts = [0, *row.ends]
        assert [(row.text or "").encode()[a:b] for a, b in zip(starts, row.ends)] == [spellings[i] for i in row.token_ids]


def test_archives_return_every_payload(spark, scratch):
    page = "<p>x</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [(5, "http://b.example/2", page), (3, "https://www.a.example/?b=1&a=2", page), (9, None, None), (2, "http://b.example/1", ""), (7, "bad\r\nurl", "é" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, scratch, F.timestamp_seconds(F.col("page_id")), pages_per_archive=2)
    index = warc.capture_index(spark, scratch, captures_per_range=2).collect()
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in index}
    assert found == {
        5: ("revisit", 3, len(page)), 3: ("response", None, len(page)), 9: ("revisit", 2, 0), 2: ("response", None, 0), 7: ("response", None, 18),
    }
    ordered = [r.url_key for r in sorted(index, key=lambda r: (r.range_no, r.place))]
    assert ordered == sorted(ordered) and "example,a)/?a=2&b=1" in ordered


def test_merge_keeps_order():
    draw = random.Random(3)
    for count in range(9):
        runs = [sorted(draw.randint(0, 20) for _ in range(draw.randint(0, 12))) for _ in range(count)]
        assert list(merge_sorted(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_model_separates_held_out_texts(spark):
    draw = random.Random(6)
    text = lambda good: " ".join(draw.choice(["tree", "river", "stone"]) + ("" if good else draw.choice(["%%%", "$$$"])) for _ in range(30))
    rows = [(i, text(i % 3 > 0), 100, int(i % 3 > 0)) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int")
    model = quality_model.fit(documents.where("doc_id < 400"))
    scores = quality_model.score(documents.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scores]) > 0.98
    odd = quality_model.score(spark.createDataFrame([(None, None, None), (1, "", 0)], "doc_id long, text string, n_chars long"), model)
    assert all(0 <= r.score <= 1 for r in odd.collect())
    assert quality_model.fit(documents.limit(0)).bias == 0


def test_nearest_finds_the_true_neighbours(spark):
    random_vectors = np.random.default_rng(2)
    centres = random_vectors.normal(size=(30, 16))
    vectors = (centres[np.arange(2000) % 30] + 0.4 * random_vectors.normal(size=(2000, 16))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] + [1.0] * 15), (None, [1.0] * 16)]
    found = learned_partitions.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    units = vectors.astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    exact = units[::50] @ units.T
    exact[np.arange(40), np.arange(0, 2000, 50)] = -2
    wanted = {(q * 50, int(n)) for q, row in enumerate(np.argsort(-exact, axis=1)[:, :5]) for n in row}
    got = found.collect()
    assert len(got) == 200 and len(wanted & {(r.query_id, r.vec_id) for r in got}) >= 180
    assert all(abs(r.score - exact[r.query_id // 50, r.vec_id]) < 1e-9 for r in got)


def test_few_vectors_return_all_candidates_with_ties_by_id(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [1.0, 0.0]), (1, [0.0, 1.0])]
    found = learned_partitions.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert [(r.rank, r.vec_id) for r in sorted(found.collect())] == [(1, 2), (2, 3), (3, 1)]
    assert learned_partitions.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
