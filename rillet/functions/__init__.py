"""Column expressions used by the operators. All are built-in Spark functions."""

from rillet.functions.cards import card_format_valid, mask_card
from rillet.functions.dates import DATE_PATTERN, format_log_date, parse_log_date
from rillet.functions.numeric import round_two_decimals, truncate_to_int
from rillet.functions.text import (
    bytes_as_text,
    concat_null_as_text,
    equals_ignore_case,
    split_dropping_trailing,
    utf16_hash,
    whole_match,
)

__all__ = [
    "DATE_PATTERN",
    "bytes_as_text",
    "card_format_valid",
    "concat_null_as_text",
    "equals_ignore_case",
    "format_log_date",
    "mask_card",
    "parse_log_date",
    "round_two_decimals",
    "split_dropping_trailing",
    "truncate_to_int",
    "utf16_hash",
    "whole_match",
]
