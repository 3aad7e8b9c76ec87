"""String expressions with the semantics of the producers that wrote the logs.

All of them are built from Spark SQL functions, so they stay inside
whole-stage code generation and run on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(c: Column | str, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty parts.

    That is how the producers split card numbers and console lines, and it
    differs from Spark's ``split``, which keeps trailing empty parts:
    ``'1-2-3-'`` gives three parts here, a text of separators only gives no
    parts, the empty text gives one empty part, and inner or leading empty
    parts are kept.
    """
    quoted = re.escape(sep)
    text = col_of(c)
    stripped = F.regexp_replace(text, f"(?:{quoted})+\\z", "")
    only_separators = (stripped == F.lit("")) & (text != F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted))


def concat_null_as_text(*parts: Column | str) -> Column:
    """Concatenate, printing a null part as the text ``null``.

    String parts are taken as literals; pass columns with ``F.col``.
    """
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p, F.lit("null")) for p in parts]
    return F.concat(*cols)


def equals_ignore_case(c: Column | str, word: str) -> Column:
    """Character-by-character case-insensitive equality with an ASCII word.

    No trimming: ``' Electronics'`` does not equal ``'electronics'``. Besides
    ASCII case, four characters fold onto ASCII letters when compared one
    character at a time: dotless i, long s, the Kelvin sign and dotted
    capital I (U+0131, U+017F, U+212A, U+0130). They are mapped first so that
    ``lower`` never changes the length.
    """
    if not word.isascii():
        raise ValueError("word must be ASCII")
    folded = F.lower(F.translate(col_of(c), "ıſKİ", "iski"))
    return folded == F.lit(word.lower())


def utf16_hash(c: Column | str) -> Column:
    """The signed 32-bit string hash over UTF-16 code units.

    ``h = 31 * h + unit`` for each code unit, wrapping at 32 bits; the empty
    string hashes to 0 and ``'a'`` to 97. A higher-order ``aggregate`` folds
    over the characters; a character outside the Basic Multilingual Plane
    counts as its two surrogate code units. Null stays null.
    """
    modulus = F.lit(1 << 32)

    def step(h: Column, ch: Column) -> Column:
        cp = F.ascii(ch).cast("bigint")
        high = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
        low = F.lit(0xDC00) + (cp - 0x10000) % 1024
        pair = F.pmod(F.pmod(h * 31 + high, modulus) * 31 + low, modulus)
        return F.when(cp > 0xFFFF, pair).otherwise(F.pmod(h * 31 + cp, modulus))

    text = col_of(c)
    chars = F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(text, ""))
    unsigned = F.aggregate(chars, F.lit(0).cast("bigint"), step)
    signed = F.when(unsigned >= 1 << 31, unsigned - (1 << 32)).otherwise(unsigned)
    return signed.cast("int")


def bytes_as_text(c: Column | str) -> Column:
    """Record key or value bytes as UTF-8 text; null stays null."""
    return col_of(c).cast("string")


def whole_match(c: Column | str, pattern: str) -> Column:
    """True where the whole text matches the Java regular expression."""
    return col_of(c).rlike(f"\\A(?:{pattern})\\z")
