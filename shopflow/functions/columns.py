"""Scalar column functions.

Everything here returns a ``Column`` built from Spark SQL built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.schema import LOW_BAND_MAX, MID_BAND_MAX, UNKNOWN

# An event time is text ``YYYY-MM-DD HH:MM:SS`` with an optional `` UTC`` suffix.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_timestamp(c: str | Column = "event_time") -> Column:
    """The UTC instant written in an event time text, or null when it is not a real time.

    The text must match ``YYYY-MM-DD HH:MM:SS`` (optionally followed by `` UTC``);
    impossible dates such as ``2019-02-30`` or hour 25 give null.  The wall time is
    read as UTC whatever the session time zone is.
    """
    t = _col(c)
    parsed = F.try_to_timestamp(
        F.concat(F.substring(t, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")
    )
    return F.when(t.rlike(EVENT_TIME_PATTERN), parsed)


def calendar_parts(c: str | Column = "event_time") -> dict[str, Column]:
    """``year``, ``month``, ``hour`` and ``dow`` (Monday 0 .. Sunday 6) of a UTC event time.

    The parts are read from the text itself (it is UTC wall time) once the
    text is known to be valid, so they do not depend on the session time zone.
    """
    t = _col(c)
    ok = event_timestamp(t).isNotNull()
    return {
        "year": F.when(ok, F.substring(t, 1, 4).cast("int")),
        "month": F.when(ok, F.substring(t, 6, 2).cast("int")),
        "hour": F.when(ok, F.substring(t, 12, 2).cast("int")),
        "dow": F.when(ok, F.weekday(F.to_date(F.substring(t, 1, 10)))),
    }


def category_top(c: str | Column = "category_code") -> Column:
    """Text before the first dot of a category path, all of it without a dot, 'unknown' when null."""
    return F.coalesce(F.substring_index(_col(c), ".", 1), F.lit(UNKNOWN))


def price_bucket(c: str | Column = "price") -> Column:
    """Right-closed price band: ``low`` <= 50 < ``mid`` <= 300 < ``high``."""
    p = _col(c)
    return (
        F.when(p <= F.lit(LOW_BAND_MAX), F.lit("low"))
        .when(p <= F.lit(MID_BAND_MAX), F.lit("mid"))
        .otherwise(F.lit("high"))
    )


def is_weekend(c: str | Column = "dow") -> Column:
    """1.0 on Saturday or Sunday (dow 5 or 6), else 0.0."""
    return (_col(c) >= 5).cast("double")


def money(c: str | Column = "price") -> Column:
    """A price as an exact decimal, so sums of money do not depend on summation order.

    Holds prices below 1e22; a larger one is an error, as leaving it out would falsify the sums.
    """
    return _col(c).cast("decimal(28,6)")


def money_sum(c: str | Column = "price") -> Column:
    """The exact sum of a group's prices, as an aggregate.

    Prices below a billion are added up as whole numbers, their millionths apart
    from the rest so that neither sum can run over; the rare larger ones as decimals.
    """
    ordinary = _col(c) < F.lit(1e9)
    millionths = F.floor(_col(c) * F.lit(1e6) + F.lit(0.5))
    whole = F.sum(F.when(ordinary, F.floor(_col(c)))).cast("decimal(38,6)")
    rest = F.sum(F.when(ordinary, millionths - F.floor(_col(c)) * F.lit(1_000_000).cast("long")))
    small = whole + (rest.cast("decimal(28,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(38,6)")
    large = F.sum(F.when(~ordinary, money(c)))
    return F.coalesce((small + large).cast("decimal(38,6)"), small.cast("decimal(38,6)"), large)


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves upward: ``floor(x * 10^p + 0.5) / 10^p``.

    Values too large to have that many decimals stay as they are.
    """
    scale = float(10**places)
    scaled = _col(c) * F.lit(scale)
    rounded = F.floor(scaled + F.lit(0.5)) / F.lit(scale)
    return F.when(F.abs(scaled) < F.lit(float(1 << 53)), rounded).otherwise(_col(c))


def period_label(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Zero-padded ``YYYY-MM`` period text."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


def segment_label(c: str | Column = "segment") -> Column:
    """Display label of a segment, such as ``Seg 3``."""
    return F.format_string("Seg %d", _col(c))
