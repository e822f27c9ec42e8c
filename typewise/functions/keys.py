"""Per-key scalar rules: code points, keystrokes, rates and the weakness terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Highest Unicode code point, and the surrogate range that names no character.
MAX_CODE_POINT = 1114111
SURROGATE_FIRST = 55296
SURROGATE_LAST = 57343

# Keys with fewer attempts than this get the rarity penalty.
RARE_KEY_ATTEMPTS = 200

# A count cell: optional sign, digits, optionally a decimal part of zeros ('112.0').
_WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
# A decimal number cell such as '234.991', '-1', '.5' or '1e3'.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: str | Column) -> Column:
    """A whole number written as text ('97', '-1', '112.0'); anything else is NULL."""
    text = _col(text)
    digits = F.regexp_replace(text, r"\.0+$", "")
    return F.when(text.rlike(_WHOLE_NUMBER_TEXT), digits.try_cast("long"))


def decimal_number(text: str | Column) -> Column:
    """A finite decimal number written as text; anything else, NaN and overflow included, is NULL."""
    text = _col(text)
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_TEXT) & (F.abs(value) < F.lit(float("inf"))), value)


def code_point_to_key(cp: str | Column = "codePoint") -> Column:
    """The character with code point `cp`, or NULL outside Unicode or on a surrogate.

    Spark's `chr` wraps at 256, so the code point is decoded as UTF-32 instead.
    A byte-order mark is put in front so that U+FEFF itself is not taken for one.
    """
    cp = _col(cp)
    valid = (cp >= 0) & (cp <= MAX_CODE_POINT) & ~cp.between(SURROGATE_FIRST, SURROGATE_LAST)
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(cp), 8, "0")))
    return F.when(valid, F.decode(utf32, "UTF-32"))


def keystrokes(hits: str | Column = "hitCount", misses: str | Column = "missCount") -> Column:
    """Strokes of a key row: hits plus misses, NULL if either is NULL."""
    return _col(hits) + _col(misses)


def miss_rate(errors: str | Column = "errors", attempts: str | Column = "attempts") -> Column:
    """Misses per attempt; 0.0 without attempts. Not clipped: it can exceed 1."""
    attempts = _col(attempts)
    return F.when(attempts > 0, _col(errors).cast("double") / attempts.cast("double")).otherwise(
        F.lit(0.0)
    )


def clip_unit(x: str | Column) -> Column:
    """Clip to [0, 1] keeping NULL (Spark's least/greatest would turn NULL into a bound)."""
    x = _col(x)
    return F.when(x < 0, F.lit(0.0)).when(x > 1, F.lit(1.0)).otherwise(x)


def rarity_penalty(attempts: str | Column = "attempts", threshold: int = RARE_KEY_ATTEMPTS) -> Column:
    """1.0 for keys with fewer than `threshold` attempts (NULL counts as 0), else 0.0."""
    return F.when(F.coalesce(_col(attempts), F.lit(0)) < threshold, F.lit(1.0)).otherwise(F.lit(0.0))
