"""Date text as the producers write it: ``Mar 2, 2026 3:04:05 PM``.

Three spellings of one format occur, depending on the JDK that wrote them:
no comma after the year, a comma after the year, and the latter with a
narrow no-break space (U+202F) before AM/PM. All are wall time without a
zone, in whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import col_of

# The date pattern of the logs, and the one used when writing JSON.
DATE_PATTERN = "MMM d, yyyy h:mm:ss a"


def parse_log_date(c: Column | str, zone: str = "+0000") -> Column:
    """Parse log date text as wall time in ``zone`` (UTC by default).

    The narrow and plain no-break spaces are mapped to spaces, and the comma
    after the year is an optional part of the pattern, so all three
    spellings parse. The zone is written into the text, so the result does
    not depend on the session time zone. Unparseable text gives null.
    """
    text = F.concat(F.translate(col_of(c), "\u202f\u00a0", "  "), F.lit(" " + zone))
    return F.try_to_timestamp(text, F.lit("MMM d, yyyy[,] h:mm:ss a Z"))


def format_log_date(c: Column | str) -> Column:
    """Timestamp to log date text (first spelling), in the session time zone."""
    return F.date_format(col_of(c), DATE_PATTERN)
