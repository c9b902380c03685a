"""Text rules for typed codes and labels, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space and line terminators (what String.prototype.trim removes):
# tab, line feed, vertical tab, form feed, carriage return, space, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000 and U+FEFF. U+0085 is not one.
JS_WHITESPACE = r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"

# Code alphabet: A-Z without I and O, then 2-9 (32 symbols).
CODE_ALPHABET = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"
CODE_PATTERN = r"^SC-[A-HJ-NP-Z2-9]{4}-[A-HJ-NP-Z2-9]{4}\z"

DEFAULT_LABEL = "Patient"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c) -> Column:
    """Remove JavaScript white space from both ends."""
    return F.regexp_replace(_col(c), f"^{JS_WHITESPACE}+|{JS_WHITESPACE}+\\z", "")


def normalize_code(c) -> Column:
    """Typed code as looked up: full Unicode upper case, every white space removed.

    Missing hyphens are not restored.
    """
    return F.regexp_replace(F.upper(_col(c)), JS_WHITESPACE, "")


def clean_label(c) -> Column:
    """Label stored on an issued code: trimmed; null or empty becomes 'Patient'."""
    return F.coalesce(F.nullif(js_trim(c), F.lit("")), F.lit(DEFAULT_LABEL))


def is_well_formed_code(c) -> Column:
    return F.coalesce(_col(c).rlike(CODE_PATTERN), F.lit(False))
