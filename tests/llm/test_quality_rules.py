"""The rule ledger against a plain count over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from rillet.llm import quality_rules as rules

SEPARATORS = r"[^\x20\x09-\x0D]+"


def measured(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(SEPARATORS, text)
    lines = [line for line in text.split("\n") if re.search(SEPARATORS, line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
            "n_upper": len(re.findall("[A-Z]", text)), "n_lower": len(re.findall("[a-z]", text))}


def made_up() -> list[tuple]:
    rng = random.Random(5)
    texts = [None, "", " \n\t\n", "\n", "a\n\na\n", "one " * 9, "é ß 漢字 😀 x #|<", "w" * 100_000, "ab " * 30_000]
    for _ in range(150):
        size, kinds = rng.randrange(120), rng.choice(["ab", "abcdefgh", ["Ab", "é", "x#", "longer", "Q"]])
        texts.append("".join(rng.choice(kinds) + rng.choice(["\n", " ", " ", "  ", "\t"]) for _ in range(size)))
    return [(k % 40 if k % 7 else None, t, 0, "x") for k, t in enumerate(texts)]


# ``n_words`` and ``failed`` also name columns that the ledger makes.
SCHEMA = "doc_id long, text string, n_words int, failed string"


def test_measures_equal_a_plain_count(spark):
    rows = made_up()
    found = rules.rule_ledger(spark.createDataFrame(rows, SCHEMA)).collect()
    want = Counter((r[0], *measured(r[1]).values()) for r in rows)
    assert Counter(tuple(r)[:-1] for r in found) == want


def test_policies_and_ablations_read_the_ledger(spark):
    ledger = rules.rule_ledger(spark.createDataFrame(made_up(), SCHEMA)).cache()
    rows = ledger.collect()
    kept = ledger.where(rules.passes(rules.PROSE_POLICY)).count()
    assert kept == sum(r.failed == 0 for r in rows) < ledger.where(rules.passes(rules.BASE_POLICY)).count()
    few = [r.n_words < 20 for r in rows]
    assert few == [bool(r.failed & 1) for r in rows]
    found = {r.rule: r for r in rules.ablations(ledger, rules.PROSE_POLICY).collect()}
    assert set(found) == set(rules.PROSE_POLICY.rules)
    for k, rule in enumerate(rules.RULES):
        without = rules.Policy("without", tuple(n for n in rules.PROSE_POLICY.rules if n != rule.name))
        row = found[rule.name]
        assert row.failing == sum(r.failed >> k & 1 for r in rows)
        assert row.kept == ledger.where(rules.passes(without)).count() == kept + row.only
    ledger.unpersist()


def test_empty_table(spark):
    ledger = rules.rule_ledger(spark.createDataFrame([], SCHEMA))
    assert ledger.count() == 0 and rules.ablations(ledger, rules.BASE_POLICY).count() == 0
