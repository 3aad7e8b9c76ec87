"""The corpus pipeline's stages on made-up rows with null and repeated ids, repeated rows and empty tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from rillet.llm import decontamination, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
RNG = random.Random(4)


def prose(n: int) -> str:
    return " ".join("".join(RNG.choices("abcdefghijklmn", k=RNG.randrange(2, 9))) for _ in range(n))


COPIED, ITEM = prose(80), prose(30)
ROWS = [(1, COPIED), (2, COPIED + " end"), (None, COPIED), (2, prose(60)), (3, prose(50)), (4, "twice " + COPIED[9:]),
        (5, None), (6, ""), (None, None), (7, prose(40) + " " + ITEM + " " + prose(9)), (None, ITEM), (7, prose(45))]
ROWS += [(8, prose(70))] * 3


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs = [(i, t, "en", None if k % 4 == 0 else "ab"[k % 2], None if t is None else len(t)) for k, (i, t) in enumerate(ROWS)]
    for name, rows, schema in (("documents", docs, SCHEMA), ("benchmark", [(1, ITEM), (2, None)], "item_id long, text string"),
                               ("labels", [(1, 1, 0), (3, 0, None)], "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def left(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_everyday_questions_match_no_ordinary_sentence(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?")], "item_id long, text string")
    texts = ["Nobody knows what it is that makes the people of this town happy.", "So: what is the capital of France? Paris.",
             "What is the old capital of France?", "It is the end of the story, and what is the use of it?"]
    texts += [f"the story of what is said of the {prose(5)}" for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in decontamination.leaked_items(docs, items).collect()) == [1, 2]


def test_good_but_toxic_text_outranks_poor_text(spark):
    # Made-up texts of three kinds, each with words of its own.
    kinds = {"clean": (1, 0), "rude": (1, 1), "junk": (0, 0), "odd": (0, None)}
    rows = [(k, f"{kind} {kind}ly words") for k, kind in enumerate(list(kinds) * 30)]
    labels = spark.createDataFrame([(k, *kinds[t.split()[0]]) for k, t in rows], "doc_id long, quality int, toxic int")
    graded = queries.keep_by_grade(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    grade = {r.doc.text.split()[0]: (r.expected_grade, r.keep) for r in graded}
    assert grade["clean"][0] > grade["rude"][0] > grade["junk"][0]
    assert grade["clean"][1] and grade["rude"][1] and not grade["junk"][1]
