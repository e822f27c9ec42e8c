"""Per-lesson and per-day scalar rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters per word when turning characters per minute into words per minute.
CHARS_PER_WORD = 5.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lesson_day(ts: str | Column = "timeStamp") -> Column:
    """The day of a lesson: the first ten characters of its timestamp as written.

    No time-zone conversion: '2025-01-16T23:52:04-05:00' stays on the 16th, and an
    impossible day such as '2022-02-30' is kept as text.
    """
    return F.substring(_col(ts), 1, 10)


# A date and a time of day, with a zone offset or none.
_MOMENT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def moment(ts: str | Column = "timeStamp") -> Column:
    """The moment a timestamp names, in UTC unless it has a zone offset; NULL if there is no such moment."""
    ts = _col(ts)
    zoned = F.when(ts.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), ts).otherwise(F.concat(ts, F.lit("Z")))
    return F.when(ts.rlike(_MOMENT_TEXT), F.try_to_timestamp(zoned))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that means skip it instead of turning NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def words_per_minute(speed: str | Column = "speed") -> Column:
    """Words per minute from characters per minute; NULL for a NULL or NaN speed."""
    return nan_to_null(speed) / F.lit(CHARS_PER_WORD)


def error_rate(errors: str | Column = "total_errors", chars: str | Column = "total_chars") -> Column:
    """Errors per character, NULL when there are no characters; not clipped."""
    chars = _col(chars)
    return F.when(chars > 0, _col(errors).cast("double") / chars.cast("double"))


def accuracy(rate: str | Column = "error_rate") -> Column:
    """One minus the error rate; NULL stays NULL and it can be negative."""
    return F.lit(1.0) - _col(rate)


def calendar_date(day: str | Column = "day") -> Column:
    """The day text when it names a real yyyy-MM-dd calendar date, else NULL."""
    day = _col(day)
    parsed = F.try_to_date(day, "yyyy-MM-dd")
    return F.when(F.date_format(parsed, "yyyy-MM-dd") == day, day)
