"""Aligned tokens against whole texts encoded and compared byte by byte, on made-up texts."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillet.llm import queries, token_alignment as ta

FOLDER = Path(os.environ["TOKENIZER_DIR"])
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a\n  b", "x\r\n;\r\n y", "\n", "don't <|endoftext|> </s>", "x▁y",
       "😀 é 漢字", "漢 漢 漢", "a  b c", " ", "a\x00b", "ﬁ Ⅳ é", "if (x) {\r\n    y = 1;\r\n}\t", "word " * 20_000,
       "w" * 3000, "same same", "same same", "a\u00a0b", "a\u00a0 b\u00a0\u00a0c \u2003d\u00a0\n e", "\u3000"]


def made_up() -> list[str | None]:
    rng = random.Random(3)
    parts = ["the", " ", " ", "\n", "\t", "  ", "é", "naïve", "漢", "😀", ".", "'s", "12", " ", " ", "-", "(", ");\r", "Ünï"]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(300)]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))


def plain(text: str | None, tokenizers) -> tuple[list[int], list[int], str, list[tuple[int, int]]]:
    """Ids, groups and links of one text, from the owner of every byte."""
    a, b = tokenizers
    if not text:
        return [], [], "", []
    code = {c: i for c, i in ta._byte_characters().items()}
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_parts = [bytes(code[c] for c in a.id_to_token(i)) for i in a_ids]
    b_parts = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in b_ids]
    if not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
        return [], [], "", []
    owner_a = [k for k, p in enumerate(a_parts) for _ in p]
    owner_b = [k for k, p in enumerate(b_parts) for _ in p]
    pairs = sorted(set(zip(owner_a, owner_b)))
    groups, seen_a, seen_b = [], [], []
    for at, (i, j) in enumerate(zip(owner_a, owner_b)):
        seen_a += [i] if i not in seen_a[-1:] else []
        seen_b += [j] if j not in seen_b[-1:] else []
        if at + 1 == len(owner_a) or (owner_a[at + 1] != i and owner_b[at + 1] != j):
            groups.append(",".join(str(a_ids[k]) for k in seen_a) + "|" + ",".join(str(b_ids[k]) for k in seen_b))
            seen_a, seen_b = [], []
    return a_ids, b_ids, ";".join(groups), [(a_ids[i], b_ids[j]) for i, j in pairs]


def test_alignment_equals_the_plain_one(spark, tokenizers, tmp_path):
    texts = made_up()
    want = [plain(t, tokenizers) for t in texts]
    holders = Counter(pair for w in want for pair in set(w[3]))
    best: dict[int, int] = {}
    for (a, _), n in holders.items():
        best[a] = max(best.get(a, 0), n)
    rows = [(k // 2 if k % 11 else None, t, 1) for k, t in enumerate(texts)]
    # ``n_a`` also names a column that the operator makes.
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.aligned_tokenizers(spark, str(tmp_path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert Counter(map(tuple, found)) == Counter(
        (i, len(a), len(b), groups.count("|"), len(links), sum(holders[p] == best[p[0]] for p in links),
         sum(holders[p] for p in links), sha256(groups.encode()).hexdigest() if groups else "")
        for (i, _, _), (a, b, groups, links) in zip(rows, want))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.aligned_tokenizers(spark, str(tmp_path)).count() == 0


def test_memory_per_byte_of_text():
    aligner = ta.Aligner((FOLDER / "byte_bpe_50k.json").read_text(encoding="utf-8"), (FOLDER / "piece_bpe_32k.model").read_bytes())
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60_000))
    tracemalloc.start()
    assert sum(len(links) for _, _, links, _ in aligner.align([text])) > 0
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * len(text)
