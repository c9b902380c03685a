"""Reading numbers typed into forms the way a browser's ``Number(text)`` does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.functions.text import _col, js_trim

_DECIMAL = r"^[+-]?(Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\z"
_HEX = r"^0[xX][0-9a-fA-F]+\z"
_OCT = r"^0[oO][0-7]+\z"
_BIN = r"^0[bB][01]+\z"

MS_PER_DAY = 86_400_000
# Largest distance from the epoch a browser date can hold, in milliseconds.
MAX_DATE_MS = 8_640_000_000_000_000


def _radix(t: Column, base: int) -> Column:
    """The digits after the two-character prefix, summed up as doubles so that no length overflows."""
    digits = F.split(F.lower(F.substring(t, F.lit(3), F.length(t))), "")
    return F.aggregate(digits, F.lit(0.0), lambda n, d: n * base + (F.instr(F.lit("0123456789abcdef"), d) - 1))


def js_number(c) -> Column:
    """Double value of ``Number(text)``: trimmed, empty is 0, decimal or exponent
    literals, 0x/0o/0b integers, signed Infinity; anything else is NaN."""
    t = js_trim(c)
    decimal = (
        F.when(t.endswith("Infinity"),
               F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(t.try_cast("double"))
    )
    return (
        F.when(t.isNull(), F.lit(float("nan")))
        .when(t == "", F.lit(0.0))
        .when(t.rlike(_DECIMAL), decimal)
        .when(t.rlike(_HEX), _radix(t, 16))
        .when(t.rlike(_OCT), _radix(t, 8))
        .when(t.rlike(_BIN), _radix(t, 2))
        .otherwise(F.lit(float("nan")))
    )


def validity_days(raw) -> tuple[Column, Column, Column]:
    """(days, defaulted, raised) for a typed validity: 0 or NaN become 14, then at least 1."""
    n = js_number(raw)
    defaulted = F.isnan(n) | (n == 0)
    base = F.when(defaulted, F.lit(14.0)).otherwise(n)
    raised = ~defaulted & (n < 1)
    days = F.greatest(base, F.lit(1.0))
    return days, defaulted, raised


def is_plain_decimal(c) -> Column:
    """A finite decimal number written plainly, such as 58 or 42.5."""
    plain = _col(c).rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z")
    return F.coalesce(plain & (F.abs(_col(c).try_cast("double")) < float("inf")), F.lit(False))
