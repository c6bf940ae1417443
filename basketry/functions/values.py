"""Value normalization shared by the scans and the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts read as a missing value by the file scans, besides the empty field.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Prices are held to six decimals when money is summed exactly.
PRICE_TYPE = "decimal(18,6)"
QUANTITY_TYPE = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so it compares equal to a missing value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def missing_to_null(c: Column | str) -> Column:
    """Empty text and the missing-value tokens become null."""
    c = _col(c)
    return F.when((c != "") & ~c.isin(*MISSING_TOKENS), c)


def text_to_whole_number(c: Column | str) -> Column:
    """Integer text as ``bigint``; anything else is null."""
    c = missing_to_null(c)
    return F.when(c.rlike(WHOLE_NUMBER_TEXT), c.try_cast("bigint"))


def text_to_decimal_number(c: Column | str) -> Column:
    """Decimal text as ``double`` (``16012`` equals ``16012.0``); else null."""
    c = missing_to_null(c)
    return F.when(c.rlike(DECIMAL_NUMBER_TEXT), c.try_cast("double"))


def invoice_no_text(c: Column | str) -> Column:
    """The invoice number as text, a missing one becoming ``nan``."""
    return F.coalesce(_col(c).cast("string"), F.lit("nan"))


def to_customer_id(c: Column | str) -> Column:
    """A whole-valued customer number such as ``16012.0`` as ``bigint``."""
    return _col(c).cast("double").cast("bigint")


def exact_line_total(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times price as an exact decimal, price held to six decimals.

    Summing these decimals gives the same total whatever the row order or
    partitioning, unlike a sum of doubles.
    """
    return _col(quantity).cast(QUANTITY_TYPE) * _col(price).cast(PRICE_TYPE)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, an exact half going to the even digit.

    Scales, rounds with ``rint`` and scales back, the way data-frame
    libraries round a column, so 1.015 (stored just below) becomes 1.01.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
