"""Near-copy classes against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm.key_filter import may_hold, shared_keys
from rillet.llm.set_join import GROUP_SIZE, similar_documents
from rillet.llm.text_arrays import shingle_sets

SCHEMA = "doc_id long, text string, id string, component string"


def shingles(text: str | None, size: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows: list[tuple], size: int, percent: int) -> dict:
    sets = {r[0]: shingles(r[1], size) for r in rows}
    component = {i: i for i in sets}
    links = {i: set() for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                if sets[a] != sets[b]:
                    links[a].add(frozenset(sets[b]))
                    links[b].add(frozenset(sets[a]))
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    return {i: (len(sets[i]), component[i], len(links[i])) for i in ids}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (3, 75), (3, 50)])
def test_matches_all_pairs(spark, size, percent):
    # Texts made up for the test: near copies with 0 to 6 edits, short texts, and odd rows.
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for length in (3, 4, 9, 12, 25, 60, 200):
        for _ in range(6):
            base = rng.choices(vocabulary, k=length)
            rows += [edited(rng, base, rng.choice([0, 0, 1, 1, 2, 3, 6])) for _ in range(6)]
    rows += [None, "", " \t\n", "one", "ONE", "one two", "w1 w2", "w1 w2", "a " * 3000]
    order = rng.sample(range(1000), len(rows))
    rows = [(i, t, "x", None) for i, t in zip(order, rows)]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
             for r in similar_documents(spark.createDataFrame(rows, SCHEMA), size, percent).collect()}
    assert found == brute_force(rows, size, percent)


def test_family_larger_than_a_group(spark):
    # Made-up copies of one text, edited so that few of them link.
    rng = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, edited(rng, base, rng.randrange(6)), None, None) for i in range(GROUP_SIZE + 90)]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links)
             for r in similar_documents(spark.createDataFrame(rows, SCHEMA), 3, 80).collect()}
    assert found == brute_force(rows, 3, 80)


def test_very_long_texts(spark):
    # Made-up texts of about 45,000 different words; the second differs from the first in a tenth.
    base = [f"w{i}" for i in range(44943)]
    near = [f"x{i}" if i % 10 == 0 else w for i, w in enumerate(base)]
    far = [f"y{i}" if i % 3 == 0 else w for i, w in enumerate(base)]
    rows = [(i, " ".join(t), None, None) for i, t in enumerate([base, near, far], 1)]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), 1, 80).collect()
    assert {(r.doc_id, r.component_id, r.n_links) for r in found} == {(1, 1, 1), (2, 1, 1), (3, 3, 0)}


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, "", ""), (7, text, "", ""), (7, text, "", ""), (7, "other words", "", ""),
            (3, text, "", ""), (9, None, "", "")]
    found = sorted(((r.doc_id, r.n_shingles, r.component_id)
                    for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == sorted([(None, 26, None), (7, 26, 3), (7, 26, 3), (7, 1, 7), (3, 26, 3), (9, 0, 9)],
                           key=str)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_parts_of_single_documents_are_not_written(spark):
    # Made-up texts without a word in common, and one copy.
    rows = [(i, " ".join(f"t{i % 99}w{k}" for k in range(200)), None, None) for i in range(100)]
    root = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = set(root.glob("shingle-parts-*"))
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).where("component_id != doc_id").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(99, 0)]
    [path] = set(root.glob("shingle-parts-*")) - before
    kept = {r.doc_id for r in spark.read.parquet(str(path)).where(F.size("keys") > 0).collect()}
    assert {0, 99} <= kept and len(kept) < 50


def test_shared_keys_are_those_of_two_texts(spark):
    rows = [(i, f"own{i} both{i // 2} often", None, None) for i in range(500)] + [(500, "twice twice", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    hashes = {w: next(shingle_sets(pa.array([w]), 1))[1][0] for r in rows for w in r[1].split()}
    shared = shared_keys(docs, "text", lambda texts: (s for _, s in shingle_sets(texts, 1)))
    found = np.array([r.key for r in shared.collect()], np.int64).view(np.uint64) >> np.uint64(32)
    assert sorted(found.tolist()) == sorted(int(h) >> 32 for w, h in hashes.items() if w[0] in "b" or w == "often")
    keys = spark.createDataFrame([(w, int(h.view(np.int64))) for w, h in hashes.items()], "word string, key long")
    passed = {r.word for r in keys.where(may_hold(shared, F.col("key"))).collect()}
    assert {w for w in hashes if w[0] in "b" or w == "often"} <= passed and len(passed) < 300
