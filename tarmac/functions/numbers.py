"""Text-to-number rules, as Column expressions.

Raw flight and coordinate files hold every value as text. These rules decide which
texts count as numbers. All of them return null instead of failing, so one bad
value never stops a job, and all stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space here is any character up to ASCII 32, as Spark's text-to-number casts trim.
# Optional surrounding white space, a sign and digits, optionally '.' and digits.
LENIENT_INT_PATTERN = r"^[\x00-\x20]*([+-]?[0-9]+)(\.[0-9]+)?[\x00-\x20]*\z"
# A decimal number with '.' as the mark and an optional exponent, white space around.
DECIMAL_PATTERN = r"^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"

# A sign and digits only: no spaces, no decimals.
PLAIN_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Texts that the lenient profile reads as a false cancelled flag (after trim, any case).
FALSE_TEXTS = ["0", "f", "false", "n", "no"]
SPACES = "".join(map(chr, range(33)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Forgiving integer: '12.7' -> 12, ' 12 ' -> 12, '-3.9' -> -3.

    Anything else ('NA', '.5', '1e3'), null, or a value outside the 32-bit range
    gives null. Plain integers, by far the most common values, are read by the cast
    alone; only the rest go through the pattern. The expression is kept small on
    purpose: it is inlined wherever a filter uses it.
    """
    c = _col(c)
    fallback = F.when(c.rlike(LENIENT_INT_PATTERN),
                      F.regexp_extract(c, LENIENT_INT_PATTERN, 1).try_cast("int"))
    return F.coalesce(c.try_cast("int"), fallback)


def plain_int(c: Column | str) -> Column:
    """Strict 32-bit integer: a sign and digits only, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INT_PATTERN), c.try_cast("int"))


def plain_long(c: Column | str) -> Column:
    """Strict 64-bit integer: a sign and digits only, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INT_PATTERN), c.try_cast("bigint"))


def decimal_double(c: Column | str) -> Column:
    """A decimal number text as a double; 'NA', '40,5', 'NaN', 'Infinity' give null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def is_false_text(c: Column | str) -> Column:
    """True when the text is a false flag under the lenient profile; null text is not."""
    c = _col(c)
    return F.coalesce(F.lower(F.btrim(c, F.lit(SPACES))).isin(FALSE_TEXTS), F.lit(False))
