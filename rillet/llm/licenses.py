"""Licence notices in documents, confirmed by conditional compression.

Around each word that licences use, the text is aligned word by word with every notice. The stretch that
a notice covers counts if it compresses much better with the notice as zstandard dictionary, so it shares long
strings with it, and if enough of the notice's words stand there. Text around the stretch plays no part.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.license_notices import NOTICES

# Every notice holds one of these; notices are looked for around them.
CUE = r"(?i)licen[sc]e|copyright|permission|warrant|redistribut|public domain"
_WORD = re.compile(r"[\w][\w.\-/]*[\w]|\w")


class _Text:
    """Words of a text in lower case, where they start, and which of them are cues."""

    def __init__(self, text: str) -> None:
        found = list(_WORD.finditer(text))
        self.words, self.starts = [w.group().lower() for w in found], [w.start() for w in found]
        self.cues = sorted({bisect_right(self.starts, c.start()) - 1 for c in re.finditer(CUE, text)})


@dataclass
class _Match:
    """A notice found in a text; places are numbers of words."""

    name: str
    first: int
    end: int
    places: set[int]            # the notice's words
    missing: list[str]
    added: list[str]
    gain: float

    def score(self) -> tuple[int, float]:
        return len(self.places) - len(self.missing) - len(self.added), self.gain

    def holds(self, other: _Match) -> bool:
        """Whether the other notice is read from the same words."""
        return (self.first <= min(other.places) and max(other.places) < self.end
                and 2 * len(self.places & other.places) > len(other.places))


class _Notice:
    """One notice, ready to compress with and to compare."""

    def __init__(self, name: str, text: str) -> None:
        known = _Text(text)
        self.name, self.words = name, known.words
        held = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor, self.plain = zstandard.ZstdCompressor(level=19, dict_data=held), zstandard.ZstdCompressor(level=19)
        # Names and versions tell short notices apart: MIT, GNU, 2.0, BY-NC.
        short = len(self.words) < 25
        self.telling = {w.lower() for w in _WORD.findall(text)
                        if any(c.isdigit() for c in w) or short and len(w) > 1 and w.isupper()}
        # How far the notice reaches before and after a cue, with room for added words.
        room = len(self.words) // 4 + 8
        self.before = max(known.cues, default=0) + room
        self.after = len(self.words) - min(known.cues, default=0) + room

    def may_stand_in(self, words: set[str], least_share: float) -> bool:
        return self.telling <= words and sum(w in words for w in self.words) >= least_share * len(self.words)

    def matches(self, text: _Text, least_gain: float, least_share: float) -> Iterator[_Match]:
        """Every stretch of the text that the notice covers."""
        done = 0
        for cue in text.cues:
            if cue >= done:
                match = self._around(text.words, cue, done, least_gain, least_share)
                if match:
                    done = match.end
                    yield match

    def _around(self, words: list[str], cue: int, low: int, least_gain: float, least_share: float) -> _Match | None:
        """The stretch that holds the cue; others nearby may be cut off here and have cues of their own."""
        low, high = max(low, cue - self.before), cue + self.after
        while self.may_stand_in(set(words[low:high]), least_share):
            match = self._align(words[low:high], low)
            share = 1 - len(match.missing) / len(self.words)
            if match.gain < least_gain or share < least_share or self.telling & set(match.missing):
                return None
            if match.first <= cue < match.end:
                return match
            if match.end <= cue:
                low = match.end
            else:
                high = match.first
        return None

    def _align(self, words: list[str], low: int) -> _Match:
        missing, added, places = [], [], set()
        first, end = len(words), 0
        for step, a, b, c, d in SequenceMatcher(None, self.words, words, autojunk=False).get_opcodes():
            if step == "equal":
                places.update(range(low + c, low + d))
            else:
                missing += self.words[a:b]
                # At its ends, a notice has at most as many other words as it lacks.
                if a == 0:
                    c = max(c, d - b)
                if b == len(self.words):
                    d = min(d, c + b - a)
                added += words[c:d]
            if c < d:
                first, end = min(first, c), max(end, d)
        data = " ".join(words[first:end]).encode()
        gain = 1 - len(self.compressor.compress(data)) / len(self.plain.compress(data))
        return _Match(self.name, low + first, low + end, places, missing, added, gain)


def _notices_in(text: str, known: list[_Notice], least_gain: float, least_share: float) -> list[tuple]:
    """Name, line, gain, missing and added words of every notice in a text, in the text's order."""
    held, kept = _Text(text), []
    words = set(held.words)
    found = [m for n in known if n.words and n.may_stand_in(words, least_share)
             for m in n.matches(held, least_gain, least_share)]
    taken = set()
    for match in sorted(found, key=_Match.score, reverse=True):
        if not (match.places <= taken or any(better.holds(match) for better in kept)):
            kept.append(match)
            taken |= match.places
    return [(m.name, text.count("\n", 0, held.starts[m.first]), m.gain, m.missing, m.added)
            for m in sorted(kept, key=lambda m: (m.first, m.end))]


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least_gain: float = 0.3,
                    least_share: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Notices in documents: one row per document and notice that stands there.

    Returns ``doc_id``, ``license``, ``line`` (where the notice starts, from 0), ``gain`` (part of the
    stretch's compressed size saved by the notice), and ``missing`` and ``added`` words against the notice's wording.
    A stretch counts if at least ``least_share`` of the notice's words stand there in order, with all
    names and version numbers. Of several notices read from the same words, the closest counts.
    Upper and lower case are the same. Null and empty texts hold none. Repeated rows give repeated results.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [_Notice(*n) for n in notices]
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.match_substring_regex(batch.column(1), CUE), False))
            rows = [(i, *found) for i, text in enumerate(batch.column(1).to_pylist())
                    for found in _notices_in(text, known, least_gain, least_share)]
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.string(), pa.int32(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())),
                 *(pa.array(c, kind) for c, kind in zip(columns[1:], kinds))],
                ["doc_id", "license", "line", "gain", "missing", "added"])

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
            .mapInArrow(scan, "doc_id long, license string, line int, gain double, "
                              "missing array<string>, added array<string>"))
