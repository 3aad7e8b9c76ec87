"""Credit card masking and format checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.text import col_of, split_dropping_trailing

MASK_PREFIX = "xxxx-xxxx-xxxx-"
MASK_SHORT = "xxxx"


def mask_card(c: Column | str) -> Column:
    """Mask a card number, keeping only its fourth dash-separated group.

    Split on ``-`` dropping trailing empty parts; with fewer than four parts
    the result is ``xxxx``, else ``xxxx-xxxx-xxxx-`` followed by the fourth
    part, even if it is empty or more parts follow. Masking a masked card
    changes nothing. Null stays null (callers set null cards aside first).
    """
    parts = split_dropping_trailing(c, "-")
    return (F.when(col_of(c).isNull(), F.lit(None))
            .when(F.size(parts) < 4, F.lit(MASK_SHORT))
            .otherwise(F.concat(F.lit(MASK_PREFIX), F.get(parts, 3))))


def card_format_valid(c: Column | str) -> Column:
    """True when the whole card is four groups of four ASCII digits joined by '-'.

    False for null, spaces, missing dashes, other group counts and trailing dashes.
    """
    return F.coalesce(col_of(c).rlike(r"\A[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}\z"), F.lit(False))
