"""Corpus operators on small made-up rows: odd values, exact round trips and brute-force results."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import (
    decontamination, grading, huffman, key_filter, licenses, mixing, pivot_search, sharding, token_files, toxicity,
)
from rillet.llm.license_notices import NOTICES
from rillet.llm.memory import frugal, frugal_group
from rillet.llm.text_arrays import gathered, words

# ``doc``, ``size`` and ``shard`` also name columns that the operators make.
SCHEMA = "doc_id long, text string, source string, doc string, size int, shard string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "d", 5, None) for i, t, s in rows], SCHEMA)


ODD = [(1, None, None), (2, "", "a"), (None, "text without an id", "a"), (4, "same text", None),
       (4, "same text", None), (5, "x " * 20000, "b"), (6, "same text", "b"), (7, " \n\t", "")]


def test_shards_hold_every_row_once(spark):
    rows = ODD + [(i, f"text {i} " * (i % 50), "c") for i in range(10, 600)]
    placed = sharding.shuffled_shards(table(spark, rows), 7, seed=3, bucket_bytes=20_000)
    found = placed.select("doc.doc_id", "doc.text", "doc.source", placed.shard, "slot").collect()
    assert Counter(tuple(r)[:3] for r in found) == Counter(rows)
    slots = {k: sorted(r.slot for r in found if r.shard == k) for k in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = placed.select("doc.doc_id", "doc.text", "doc.source", placed.shard, "slot").collect()
    assert Counter(found) == Counter(again)


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = ODD[:4] + [(i, "w " * rng.randrange(1, 60), rng.choice("aaabbc")) for i in range(10, 3000)]
    planned = mixing.plan_mix(table(spark, rows), mixing.word_count(F.col("text")), [5, 2, 1])
    found = planned.select("doc.source", planned.size, "source_size", "target", "copies").collect()
    total = sum(len((t or "").split()) for _, t, _ in rows)
    targets = {r.source: (r.source_size, r.target) for r in found}
    assert math.isclose(sum(t for _, t in targets.values()), total)
    for source, (size, target) in targets.items():
        own = [r for r in found if r.source == source]
        assert target <= 3 * size + 1e-6
        assert abs(sum(r["size"] * r.copies for r in own) - target) <= 120
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1
    assert mixing.mixed(planned).count() == sum(r.copies for r in found)


def test_keys_are_packed_without_copies_of_them_all():
    keys = np.random.default_rng(5).integers(0, 1 << 63, 1 << 18).astype(np.uint64)
    expected, size = np.sort(keys) >> np.uint64(26), keys.nbytes
    tracemalloc.start()
    packed = key_filter._packed(keys, 6)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * size
    found = [g << 32 | k for g, own in zip(*packed.to_pydict().values()) for k in np.frombuffer(own, "<u4").tolist()]
    assert found == expected.tolist()


def test_small_arrays_are_gathered():
    arrays = [np.arange(n, dtype=np.uint64) for n in (3, 0, 2, 9, 4)]
    found = list(gathered(iter(arrays), 5))
    assert [len(x) for x in found] == [5, 9, 4]
    assert np.array_equal(np.concatenate(found), np.concatenate(arrays))


@pytest.mark.parametrize("of_group", [False, True])
def test_steps_give_their_memory_back(of_group):
    def resident():
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    last = []

    def work(rows):
        # An array that stays at the end keeps the free space before it from being returned unasked.
        last.append([np.ones(1 << 13) for _ in range(2048)].pop())
        return rows

    table = pa.table({"a": [1]})
    before = resident()
    if of_group:
        assert frugal_group(work)(table) == table
    else:
        assert list(frugal(lambda batches: map(work, batches))(iter(table.to_batches()))) == table.to_batches()
    assert resident() - before < 64 << 20


def test_only_texts_are_sent_to_be_graded(spark):
    docs = table(spark, [(1, "some words", "a"), (2, None, "b")])
    graded = grading.graded(docs, grading.GradeModel(np.zeros(1 << grading.BITS), np.zeros(1)))
    assert [(r.doc.doc_id, r.expected_grade, r.tails) for r in graded.collect()] == [(1, 0.5, [0.5]), (2, 0.5, [0.5])]
    plan = graded._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def test_token_files_round_trip(spark, tmp_path):
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    plain = Tokenizer.from_str(tokenizer)
    rows = [r for r in ODD if r[0]] + [(9, "wide  space  here  ", "a"), (8, "it's <|endoftext|> Ünï  42", "a")]
    token_files.write_token_files(table(spark, rows), str(tmp_path / "tokens"), tokenizer)
    found = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    expected = [(i, plain.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, _ in sorted(rows, key=lambda r: r[0])]
    assert [(r.doc_id, np.frombuffer(r.tokens, "<u4").tolist()) for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0, *(len(t) for _, t in expected[:-1])]).tolist()


@pytest.mark.parametrize("counts", [[5], [1, 1], [0, 3, 0, 9, 1], [2 ** k for k in range(12)]])
def test_huffman_codes(counts):
    lengths = huffman.code_lengths(np.array(counts), 6)
    assert lengths.max() <= 6 and sum(2.0 ** -n for n in lengths if n) <= 1
    symbols = np.random.default_rng(0).choice(np.flatnonzero(counts), 1000)
    assert huffman.decode(*huffman.encode(symbols, lengths), 1000, lengths).tolist() == symbols.tolist()


def test_top_products_match_brute_force(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.randrange(-9, 9) for _ in range(6)]) for i in range(700)]
    odd = [(800, None), (801, [1, None]), (None, [1] * 6), (802, [3, 3]), (803, [0] * 6)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, vector array<long>")
    found = pivot_search.top_inner_products(frame, F.col("vec_id") % 50 == 0, k=4).collect()
    usable = vectors + [(802, [3, 3, 0, 0, 0, 0]), (803, [0] * 6)]
    expected = set()
    for q, a in usable:
        best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)[:4]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best) if q % 50 == 0}
    assert {tuple(r) for r in found} == expected


def test_leaks_copied_and_paraphrased(spark):
    # Made-up benchmark items and documents.
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(n)] for n in (15, 30, 58)]
    filler = lambda n: [word() for _ in range(n)]
    loose = [w if k % 5 else word() for k, w in enumerate(items[1])]
    rows = ODD + [(20, " ".join(filler(70) + items[0] + filler(33)), "a"), (21, " ".join(loose), "a"),
                  (22, " ".join(filler(9) + items[2]), "a"), (23, " ".join(filler(300)), "a")]
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(8, None), (9, " ")],
                                      "item_id long, text string")
    found = decontamination.leaked_items(table(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(20, 0), (21, 1), (22, 2)}


def test_leaks_among_unknown_words(spark):
    # Made-up items of common and rare words, in documents whose other words stand nowhere else.
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("klmnopqrst", k=7))
    common = [word() for _ in range(12)]
    items = [[rng.choice(common) if k % 2 else word() for k in range(n)] for n in (8, 20, 59)]
    changed = lambda item: [word() if k % 20 in (0, 4, 8, 10, 14, 18) else w for k, w in enumerate(item)]
    text = lambda item: " ".join([word() for _ in range(45)] + item + [word() for _ in range(45)])
    rows = [(k, text(change(item)), "a") for k, (item, change) in enumerate((i, c) for i in items for c in (list, changed))]
    rows += [(100 + k, " ".join(rng.choices(common, k=30)), "a") for k in range(400)]
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = decontamination.leaked_items(table(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id < 100} == {(k, k // 2) for k in range(6)}


def test_licence_versions_are_told_apart(spark):
    gpl = "This work is licensed under the GNU General Public License, version "
    rows = ODD + [(20, f"prose\n{gpl}3.", "a"), (21, f"{gpl}2.", "a"), (22, f"{gpl}7.", "a"),
                  (23, "He lost his driving licence.", "a"), (24, "x\n\nReleased under the MIT License.\ny", "a")]
    found = licenses.license_notices(table(spark, rows)).collect()
    assert {(r.doc_id, r.license, r.line) for r in found} == {(20, "GPL-3.0", 1), (21, "GPL-2.0", 0), (24, "MIT", 2)}


def test_licences_within_a_line_of_prose(spark):
    # Made-up documents of one line each.
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{prose} {text} {prose}", "a") for i, (_, text) in enumerate(NOTICES)]
    found = licenses.license_notices(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.license, r.added) for r in found) == [(i, name, []) for i, (name, _) in enumerate(NOTICES)]


def test_licences_side_by_side(spark):
    gpl = "This work is licensed under the GNU General Public License, version "
    rows = [(1, "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.", "a"),
            (2, f"{gpl}2. {gpl}3.", "a"), (3, f"{gpl}2 or version 3.", "a"),
            (4, "Released under the MIT License.\n\nReleased under the MIT License.", "a")]
    found = licenses.license_notices(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.license, r.line) for r in found) == [
        (1, "Apache-2.0", 1), (1, "MIT", 0), (2, "GPL-2.0", 0), (2, "GPL-3.0", 0),
        (3, "GPL-2.0", 0), (3, "GPL-3.0", 0), (4, "MIT", 0), (4, "MIT", 2)]


def test_licences_in_any_case(spark):
    rows = [(2 * i + k, case(text), "a") for i, (_, text) in enumerate(NOTICES)
            for k, case in enumerate((str.lower, str.upper))]
    found = licenses.license_notices(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, NOTICES[k // 2][0]) for k in range(len(rows))]


def test_numbered_clauses_and_openings_of_licences(spark):
    # Made-up holders; the licences are told apart by their clauses.
    text = {name: text for name, text in NOTICES}
    numbered = lambda t: t.replace("Redistributions of", "\n1. Redistributions of").replace(
        "Redistributions in", "\n2. Redistributions in").replace("Neither", "\n3. Neither")
    opening = ("GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\nCopyright (C) 2007 Free Software "
               "Foundation, Inc. <https://fsf.org/>\nEveryone is permitted to copy and distribute verbatim copies\n"
               "of this license document, but changing it is not allowed.\n\nPreamble")
    rows = [(1, "Copyright (c) 2001, A. Holder\n" + numbered(text["BSD-2-Clause"]), "a"),
            (2, "Copyright (c) 2001, A. Holder\n" + numbered(text["BSD-3-Clause"]), "a"),
            (3, opening, "a"), (4, opening.replace("AFFERO ", "").replace("19 November", "29 June"), "a"),
            (5, text["Unlicense"], "a")]
    found = licenses.license_notices(table(spark, rows)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [
        (1, "BSD-2-Clause"), (2, "BSD-3-Clause"), (3, "AGPL-3.0"), (4, "GPL-3.0"), (5, "Unlicense")]


def test_classifiers_on_texts_held_back(spark):
    # Made-up texts: grade 0 shouts, grade 1 lists, grade 2 is prose; "grumblefoo" marks toxic ones.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghijklm", k=5))
    styles = [lambda w: w.upper() + "!!", lambda w: w + " |", lambda w: w]
    rows, labels = list(ODD), []
    for i in range(100, 700):
        grade, toxic = rng.randrange(3), rng.randrange(2)
        text = [styles[grade](word()) for _ in range(40)] + ["Grumblefoo" + word()] * toxic
        rows.append((i, " ".join(text), None))
        labels.append((i, grade, toxic))
    docs = table(spark, rows)
    known = spark.createDataFrame([x for x in labels if x[0] % 3] + [(None, 1, 1), (1, None, None)],
                                  "doc_id long, grade int, toxic int")
    model = grading.fit_grades(docs, known, F.col("grade"))
    assert np.all(np.diff(model.thresholds) > 0)
    grades = {r.doc_id: r.expected_grade for r in grading.graded(docs, model).select("doc.doc_id", "expected_grade").collect()}
    scores = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, known, F.col("toxic"))).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    scores = {r.doc_id: r.score for r in scores}
    held = [x for x in labels if x[0] % 3 == 0]
    assert np.mean([round(grades[i]) == g for i, g, _ in held]) > 0.95
    assert np.mean([(scores[i] >= 0.5) == t for i, _, t in held]) > 0.95


def test_words_are_learned_once_with_and_without_marks():
    encoder = token_files.WordTokens(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8"), 0)
    texts = ["a word and a word, a word. (word) word!\nword,word; it's. x.'s ?!", "word\u00a0  word  ,word", ", <|endoftext|>. a", "", "."]
    piece, = words(pa.array(texts), lower=False)
    found = encoder.encode(piece)
    assert [t.tolist() for t in found] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in texts]
    known = len(encoder.place)
    more, = words(pa.array(["a word! and, a word; a word:"]), lower=False)
    encoder.encode(more)
    # Only the marks that no text had alone are new.
    assert len(encoder.place) - known <= 2


def test_latent_basis_spans_passages_of_all_tasks(spark):
    texts = [f"w{k} w{k + 1} w{k % 3}" for k in range(12)]
    vocabulary = np.unique(np.concatenate(decontamination._hashes(texts)))
    weights = np.linspace(1, 2, len(vocabulary))
    passages = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    basis = decontamination.latent_basis(passages, vocabulary, weights, len(texts))
    matrix = np.stack([np.bincount(np.searchsorted(vocabulary, t), minlength=len(vocabulary)) * weights
                       for t in decontamination._hashes(texts)])
    assert np.allclose(matrix @ basis @ basis.T, matrix)
    assert np.allclose(basis.T @ basis, np.eye(len(texts)))
