"""Hash trees and proofs against a plain reading of the rules, on made-up rows."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from rillet.llm import merkle, queries

# ``digest``, ``at`` and ``tree`` also name columns that the operator makes.
SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, digest string, at int, tree string"


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def expected(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``leaves`` and each leaf's siblings per level."""
    steps, spread, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in spread[k]:
                    steps[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        spread = [[leaf for k in run for leaf in spread[k]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], steps


def made_up(n: int) -> list[tuple]:
    rng = random.Random(n)
    ids = rng.sample(range(10 * n), n)
    rows = [(i, rng.choice([None, "", "line\nline", f"text {i}", "ß😀\n"]), rng.choice("aaaab"), "en", 3) for i in ids]
    return rows + [(10 * n + 1, "alone", "c", None, None), (10 * n + 2, "no source", None, "en", 1),
                   (None, "no id\n", "a", "en", 1), (10 * n + 3, "x" * 100_000, "", "en", 1)]


def digest(row: tuple, text: str | None) -> str:
    values = [row[0], row[2], row[3], row[4], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("levels", [1, 8])
def test_proofs_equal_the_plain_tree(spark, levels):
    rows = made_up(60)
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    found = merkle.merkle_proofs(docs, merkle.row_digest(*fields), levels=levels).collect()
    rows.sort(key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0))
    trees = [[digest(r, r[1]) for r in own] for _, own in groupby(rows, key=lambda r: r[2])]
    tops = [expected(leaves) for leaves in trees]
    root, upper = expected([t for t, _ in tops])
    want = {leaf: (top, root, own + above) for leaves, (top, steps), above in zip(trees, tops, upper)
            for leaf, own in zip(leaves, steps)}
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, [tuple(s) for s in r.proof]) == want[r.leaf]


def test_changed_texts_fail(spark, tmp_path):
    rows = made_up(40)
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = queries.document_proofs(spark, str(tmp_path)).collect()
    texts = {digest(r, r[1]): r for r in rows}
    assert {r.leaf for r in found} == set(texts)
    for r in found:
        row = texts[r.leaf]
        changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and "\n" in (row[1] or "")
        assert r.verified == (not changed) and (r.folded_root == r.root) == r.verified


def test_tables_of_no_row_and_one_row(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    one = merkle.merkle_proofs(docs, F.lit("d")).first()
    assert (one.leaf, one.subroot, one.root, one.proof) == ("d", "d", "d", [])
    assert merkle.merkle_proofs(docs.where("doc_id = 2"), F.lit("d")).count() == 0
