"""Rules on text quality, kept as a ledger of bits so that policies can change without reading texts again.

Every text is measured once. A rule is a condition on the measurements and has a bit of its own; the ledger
keeps the measurements and the bits of the rules that a text fails. A policy is a versioned
choice of rules, and so a bit mask: it decides from the ledger alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.text_arrays import Words, mix, span_hashes, words

# Words of the windows that are looked for twice in a text.
WINDOW = 8
_BASE = np.uint64(0xD6E8FEB86659FD93)
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower"]


@dataclass(frozen=True)
class Rule:
    """A text fails the rule if ``fails``, a SQL condition on the measurements, is true."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """The rules, by name, that a text must pass to be kept."""

    version: str
    rules: tuple[str, ...]


# A rule's place in the list is its bit: add new rules at the end.
RULES = [
    Rule("few words", "n_words < 20"),
    Rule("repeated words", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated lines", "2 * n_dup_lines > n_lines"),
    Rule("short words", "word_chars < 2 * n_words"),
    Rule("capitals", "n_upper > n_lower"),
]
BASE_POLICY = Policy("base", ("few words", "repeated words"))
PROSE_POLICY = Policy("prose 1", tuple(rule.name for rule in RULES))


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``marks`` are set in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key comes earlier in the array."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def _repeated_lines(piece: Words) -> tuple[np.ndarray, np.ndarray]:
    """Number of lines with a word in each text, and of those that equal an earlier one."""
    breaks = np.flatnonzero(piece.data == ord("\n"))
    starts = np.sort(np.concatenate((piece.bounds[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((breaks, piece.bounds[1:])))
    held = np.searchsorted(piece.starts, ends) > np.searchsorted(piece.starts, starts)
    starts, ends = starts[held], ends[held]
    text = np.searchsorted(piece.bounds, starts, "right") - 1
    again = _seen_before(mix(span_hashes(piece.data, starts, ends) ^ mix(text.astype(np.uint64) + np.uint64(1))))
    return np.bincount(text, minlength=len(piece)), np.bincount(text[again], minlength=len(piece))


def _repeated_words(piece: Words) -> np.ndarray:
    """Number of words in each text that lie in a window of ``WINDOW`` words found there twice or more."""
    n = len(piece.hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(piece), np.int64)
    text = np.repeat(np.arange(len(piece)), np.diff(piece.first))
    runs = text[:n].astype(np.uint64) + np.uint64(1)
    for k in range(WINDOW):
        runs = runs * _BASE + piece.hashes[k:k + n]
    at = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    runs = mix(runs[at])
    order = np.argsort(runs)
    equal = runs[order[1:]] == runs[order[:-1]]
    twice = np.zeros(len(at), bool)
    twice[order[1:]] |= equal
    twice[order[:-1]] |= equal
    steps = np.zeros(len(piece.hashes) + 1, np.int64)
    steps[at[twice]] += 1
    steps[at[twice] + WINDOW] -= 1
    return _per_text(np.cumsum(steps[:-1]) > 0, piece.first)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words(batch.column(1), lower=False):
            data, bounds = piece.data, piece.bounds
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            in_words = np.concatenate(([0], np.cumsum(chars[piece.ends] - chars[piece.starts])))
            n_lines, n_dup_lines = _repeated_lines(piece)
            found = [np.diff(piece.first), np.diff(in_words[piece.first]), _per_text(_SYMBOL[data], bounds),
                     n_lines, n_dup_lines, _repeated_words(piece),
                     _per_text((data >= ord("A")) & (data <= ord("Z")), bounds),
                     _per_text((data >= ord("a")) & (data <= ord("z")), bounds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(piece.row, len(piece)), *[pa.array(f.astype(np.int64)) for f in found]],
                [batch.schema.names[0], *MEASURES])


def rule_ledger(docs: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per input row: its id, the measurements of its whole text, and ``failed``, a bit per failed rule.

    Words are runs of characters other than space and U+0009 to U+000D. ``word_chars`` counts characters in words;
    ``n_symbols`` the characters #*$%&|<>; ``n_lines`` lines with a word, and ``n_dup_lines`` those equal to an earlier
    line; ``n_repeat_words`` words in windows of eight words that the text has twice or more. ``n_upper`` and ``n_lower``
    count the letters A to Z. A null or empty text measures 0 everywhere. Rows may share an id or have none.
    """
    held = docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text"))
    kind = held.schema[0].dataType.simpleString()
    measured = held.mapInArrow(_measured, f"`{id_column}` {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule.fails), 1 << k).otherwise(0).cast("long")
            for k, rule in enumerate(RULES if rules is None else rules)]
    return measured.withColumn("failed", sum(bits, F.lit(0).cast("long")))


def policy_mask(policy: Policy, rules: list[Rule] | None = None) -> int:
    """The bits of a policy's rules."""
    place = {rule.name: k for k, rule in enumerate(RULES if rules is None else rules)}
    return sum(1 << place[name] for name in set(policy.rules))


def passes(policy: Policy, rules: list[Rule] | None = None) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablations(ledger: DataFrame, policy: Policy, rules: list[Rule] | None = None) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that the policy would keep without it.

    Returns ``version``, ``rule``, ``failing``, ``only`` (rows that fail no other rule of the policy) and ``kept``
    (rows kept without the rule). Rows are counted by their bits first, so that few rows are left to compare.
    """
    mask = policy_mask(policy, rules)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("rows"))
    own = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(policy_mask(Policy("", (name,)), rules))
                                       .cast("long").alias("bit")) for name in policy.rules]))
    each = patterns.select("bits", "rows", own.alias("own")).select("bits", "rows", "own.*")

    def count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return each.groupBy("rule").agg(
        count(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failing"),
        count(F.col("bits") == F.col("bit")).alias("only"),
        count((F.col("bits") == 0) | (F.col("bits") == F.col("bit"))).alias("kept")).select(
            F.lit(policy.version).alias("version"), "rule", "failing", "only", "kept")
