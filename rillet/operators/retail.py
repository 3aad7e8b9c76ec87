"""Retail purchase records: decoding, masking, patterns, rewards and routing.

A purchase is a JSON object with ``firstName, lastName, customerId,
creditCardNumber, itemPurchased, department, employeeId, quantity, price``
(the unit price), ``purchaseDate, zipCode, storeId``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.cards import card_format_valid, mask_card
from rillet.functions.numeric import truncate_to_int
from rillet.functions.text import concat_null_as_text, equals_ignore_case, utf16_hash
from rillet.operators.routing import branch_label
from rillet.sources.json_codec import PURCHASE_FIELDS, decode_json

NULL_CARD = "null_card"

PURCHASE_COLUMNS = [n for n, _ in PURCHASE_FIELDS]

# The retail job's defaults: price threshold of the expensive-purchase sink,
# the two routed departments (first match wins), the correlation window and
# the employee id used for security-check purchases.
PRICE_THRESHOLD = 5.0
COFFEE = "coffee"
ELECTRONICS = "electronics"
CORRELATION_WINDOW_SECONDS = 20 * 60
SECURITY_EMPLOYEE_ID = "000000"


def decode_purchases(records: DataFrame, keep: list[str] | None = None,
                     outputs: list[str] | None = None) -> DataFrame:
    """Decode purchase payloads; ``status`` is ok, empty, invalid or null_card.

    A decoded purchase without a card number is set aside as ``null_card``:
    it can be neither masked nor published. ``keep`` names the record
    columns to carry (default: all but key and value) and ``outputs`` the
    purchase fields to return (default: all).
    """
    if keep is None:
        keep = [c for c in records.columns if c not in ("value", "key")]
    return decode_json(records, PURCHASE_FIELDS, keep=keep, outputs=outputs,
                       required="creditCardNumber", missing=NULL_CARD)


def mask_purchases(purchases: DataFrame) -> DataFrame:
    """Replace each card number by its masked form; all other fields unchanged."""
    return purchases.withColumn("creditCardNumber", mask_card("creditCardNumber"))


def amount(price: str = "price", quantity: str = "quantity") -> Column:
    """Unit price times quantity, in double arithmetic."""
    return F.col(price) * F.col(quantity).cast("double")


def reward_customer(last: str = "lastName", first: str = "firstName") -> Column:
    """The reward account key: ``lastName,firstName``, a null part written as ``null``.

    Keyed by name, so namesakes with different ids share an account.
    """
    return concat_null_as_text(F.col(last), ",", F.col(first))


def reward_points() -> Column:
    """Points earned by a purchase: its amount truncated to a 32-bit int."""
    return truncate_to_int(amount())


def expensive(threshold: float = PRICE_THRESHOLD) -> Column:
    """Unit price strictly above ``threshold`` (NaN is not above anything)."""
    return (F.col("price") > F.lit(threshold)) & ~F.isnan(F.col("price"))


def purchase_time_key() -> Column:
    """The purchase time in epoch milliseconds, used as a record key."""
    return F.unix_millis(F.col("purchaseDate"))


def department_branch(first: str = COFFEE, second: str = ELECTRONICS) -> Column:
    """``first`` or ``second`` by case-insensitive equality of the department, else null."""
    return branch_label([
        (first, equals_ignore_case("department", first)),
        (second, equals_ignore_case("department", second)),
    ])


def customer_partition(n: int, column: str = "customerId") -> tuple[Column, Column]:
    """The 32-bit string hash of the customer id and its non-negative partition mod ``n``."""
    h = utf16_hash(column)
    return h, F.pmod(h, F.lit(n)).cast("int")


def card_check(column: str = "creditCardNumber") -> Column:
    """Whether the card is four dash-joined groups of four digits."""
    return card_format_valid(column)


def correlated_purchase(coffee_prefix: str = "c_", electronics_prefix: str = "e_") -> list[Column]:
    """Columns of the correlated record built from a (coffee, electronics) pair.

    Either side may be missing (outer joins): a missing side adds no item,
    counts price 0.0 and has a null time. The total adds unit prices and
    ignores quantity.
    """
    c, e = coffee_prefix, electronics_prefix
    return [
        F.coalesce(F.col(c + "customerId"), F.col(e + "customerId")).alias("customerId"),
        F.array_compact(F.array(F.col(c + "itemPurchased"), F.col(e + "itemPurchased")))
        .alias("itemsPurchased"),
        (F.coalesce(F.col(c + "price"), F.lit(0.0))
         + F.coalesce(F.col(e + "price"), F.lit(0.0))).alias("totalAmount"),
        F.col(c + "purchaseDate").alias("firstPurchaseTime"),
        F.col(e + "purchaseDate").alias("secondPurchaseTime"),
    ]
