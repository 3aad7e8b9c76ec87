"""JSON payloads of the topic logs: decoding with a status, and encoding.

Payloads are written by a default-configured JSON object mapper: absent
fields mean null, and numbers then read as 0 / 0.0 and booleans as false;
unknown fields are ignored; numbers may be quoted; dates are text (see
:mod:`rillet.functions.dates`).

Decoding never fails a job. Each record gets a ``status``:

* ``empty``   - the value is null, empty or the text ``null`` (no record; a
  delete on a keyed table),
* ``invalid`` - not one complete JSON object, or a field of the wrong type,
* ``ok``      - decoded.

Callers keep ``ok`` rows and send ``invalid`` ones to a quarantine sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.dates import DATE_PATTERN, parse_log_date
from rillet.functions.numeric import json_bool, json_double, json_instant, json_int

EMPTY = "empty"
INVALID = "invalid"
OK = "ok"

_CORRUPT = "_corrupt_record"

# Field kinds: string, int, double, bool, date (text), instant (an object of seconds and nanos).
PURCHASE_FIELDS = [
    ("firstName", "string"), ("lastName", "string"), ("customerId", "string"),
    ("creditCardNumber", "string"), ("itemPurchased", "string"), ("department", "string"),
    ("employeeId", "string"), ("quantity", "int"), ("price", "double"),
    ("purchaseDate", "date"), ("zipCode", "string"), ("storeId", "string"),
]

TRADE_FIELDS = [
    ("symbol", "string"), ("sector", "string"), ("industry", "string"), ("shares", "int"),
    ("sharePrice", "double"), ("customerId", "string"), ("transactionTimestamp", "date"),
    ("purchase", "bool"),
]

TICKER_FIELDS = [("price", "double"), ("symbol", "string")]

CLICK_FIELDS = [("symbol", "string"), ("link", "string"), ("timestamp", "instant")]

_DEFAULTS = {"int": 0, "double": 0.0, "bool": False}


def _convert(raw: Column, kind: str) -> Column:
    if kind == "int":
        return json_int(raw)
    if kind == "double":
        return json_double(raw)
    if kind == "bool":
        return json_bool(raw)
    if kind == "date":
        return parse_log_date(raw)
    if kind == "instant":
        return json_instant(raw)
    return raw


def value_is_empty(value_text: Column) -> Column:
    """Null, empty or the text ``null`` (surrounding white space ignored)."""
    return value_text.isNull() | F.trim(value_text).isin("", "null")


def decode_json(df: DataFrame, fields: list[tuple[str, str]], value_col: str = "value",
                keep: list[str] | None = None, outputs: list[str] | None = None,
                required: str | None = None, missing: str | None = None) -> DataFrame:
    """Decode a JSON value column into typed fields plus ``status``.

    Every field is first read as text (a JSON number, quoted or not, keeps
    its digits), then converted, so quoted numbers are accepted. A present
    field that does not convert makes the record ``invalid``. Absent numbers
    and booleans take their defaults once the record is valid.

    ``keep`` lists the input columns carried along (default: all others) and
    ``outputs`` the decoded fields to return (default: all); decode only what
    a job needs, as the optimizer cannot prune the decoded row afterwards.
    With ``required``, a valid record whose ``required`` field is null gets
    status ``missing`` instead of ok.
    """
    text = F.col(value_col).cast("string")
    # Parse only the fields that are returned, required or type-checked; the
    # parser still reads the whole object, so malformed JSON is still caught.
    parsed_fields = [(n, k) for n, k in fields
                     if outputs is None or n in outputs or n == required
                     or k not in ("string", "bool")]
    # The parser stops at a closing brace, whatever follows. So the value is parsed inside another object,
    # with a field behind it that is only found if the value is one whole object.
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"length":'), F.length(text).cast("string"), F.lit("}"))
    inner = T.StructType([T.StructField(n, T.StringType()) for n, _ in parsed_fields]
                         or [T.StructField("_none", T.StringType())])
    wire = T.StructType([T.StructField("value", inner), T.StructField("length", T.IntegerType()),
                         T.StructField(_CORRUPT, T.StringType())])
    keep = keep if keep is not None else [c for c in df.columns if c != value_col]
    parsed = df.select(
        *keep,
        value_is_empty(text).alias("_empty"),
        F.length(text).alias("_length"),
        F.from_json(wrapped, wire, {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                                    "columnNameOfCorruptRecord": _CORRUPT}).alias("_w"),
    ).select(*keep, "_empty", "_length", "_w", F.col("_w.value").alias("_j"))
    # Stage 1: raw text and converted value of every field, as plain columns,
    # so that later stages refer to them instead of repeating the conversions.
    converted = parsed.select(
        *keep, "_empty",
        (F.col("_j").isNull() | F.col("_w").getField(_CORRUPT).isNotNull()
         | ~F.col("_w.length").eqNullSafe(F.col("_length"))).alias("_corrupt"),
        *[F.col("_j").getField(n).alias(f"_raw_{n}") for n, k in parsed_fields
          if k not in ("string", "bool")],
        *[_convert(F.col("_j").getField(n), k).alias(f"_typed_{n}") for n, k in parsed_fields])
    # Stage 2: the record's status.
    bad_type = F.lit(False)
    for n, k in parsed_fields:
        if k not in ("string", "bool"):
            bad_type = bad_type | (F.col(f"_raw_{n}").isNotNull() & F.col(f"_typed_{n}").isNull())
    status = (F.when(F.col("_empty"), F.lit(EMPTY))
              .when(F.col("_corrupt") | bad_type, F.lit(INVALID)))
    if required:
        status = status.when(F.col(f"_typed_{required}").isNull(), F.lit(missing))
    status = status.otherwise(F.lit(OK))
    emitted = [(n, k) for n, k in parsed_fields if outputs is None or n in outputs]
    with_status = converted.select(*keep, *[f"_typed_{n}" for n, _ in emitted], status.alias("status"))
    # Stage 3: defaults for absent numbers and booleans of valid records.
    out = [F.col(c) for c in keep]
    for n, k in emitted:
        value = F.col(f"_typed_{n}")
        if k in _DEFAULTS:
            value = F.when(F.col("status") == OK, F.coalesce(value, F.lit(_DEFAULTS[k])))
        out.append(value.alias(n))
    # The decoded row leaves through a generator. Filters on decoded columns
    # (status above all) then stay above it: pushed through plain projections
    # they would inline the whole decoder into the filter, once per reference.
    return with_status.select(F.inline(F.array(F.struct(*out, F.col("status")))))


# Options of the JSON writer: dates as log text in UTC wall time, whatever
# the session time zone.
JSON_WRITE_OPTIONS = {"timestampFormat": DATE_PATTERN, "timeZone": "UTC"}


def encode_json(cols: list[str | Column]) -> Column:
    """Encode columns as a JSON object; null fields are left out, dates as UTC log text."""
    return F.to_json(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]),
                     JSON_WRITE_OPTIONS)
