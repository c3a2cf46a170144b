"""Cell data types, decided with native Column expressions.

A cell's type is decided on its text after trimming white space (the same
characters Python's ``str.strip`` removes), tested in this order:

* ``INTEGER (LONG)`` - an optional sign and ASCII digits, single underscores
  allowed between digits (``1_000``).
* ``REAL`` - an optional sign and ``nan``/``inf``/``infinity`` in any case, or
  a decimal mantissa with at least one digit, an optional point and fraction
  and an optional ``e``/``E`` exponent; underscores as for integers.
* ``DATE/TIME`` - a valid calendar date written ``yyyy-MM-dd``, ``M/d/yyyy``
  or ``Monthname d yyyy`` (full English month name, any case), optionally
  followed by a space and ``H:mm`` or ``H:mm:ss`` with an optional `` AM`` or
  `` PM`` (then the hour is 1-12 and 12 AM is midnight).
* ``TEXT`` - anything else, including the placeholder text ``null``.

NULL and empty (after trimming) values have no type.  Everything is a
regex test or an arithmetic check inside whole-stage codegen; no Python runs
per row.  Regexes guard every cast, so ANSI mode never raises and Spark's
cast leniencies (``1d``, ``0x1p3``) never leak in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER = "INTEGER (LONG)"
REAL = "REAL"
DATETIME = "DATE/TIME"
TEXT = "TEXT"

#: Profile order of the data types.
TYPE_ORDER = [INTEGER, REAL, DATETIME, TEXT]

# White space removed by trimming: Unicode white space plus the four ASCII
# separator controls that Python also treats as space.
_WS = r"[\s\x1c-\x1f]"
_TRIM = rf"(?U)^{_WS}+|{_WS}+$"

_DIGITS = r"[0-9]+(?:_[0-9]+)*"
INTEGER_PATTERN = rf"^[+-]?{_DIGITS}$"
REAL_PATTERN = (
    rf"^[+-]?(?:(?i:nan|inf|infinity)|"
    rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?)$"
)

# English month names, January to December.
MONTHS = ["january", "february", "march", "april", "may", "june", "july",
          "august", "september", "october", "november", "december"]

_TIME = r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?: (AM|PM))?)?$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME
_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME
_NAMED = r"^(?i:(" + "|".join(MONTHS) + r")) ([0-9]{1,2}) ([0-9]{4})" + _TIME


def trimmed(c: Column) -> Column:
    """The value with surrounding white space removed."""
    return F.regexp_replace(c, _TRIM, "")


def is_integer_text(t: Column) -> Column:
    return t.rlike(INTEGER_PATTERN)


def is_real_text(t: Column) -> Column:
    return t.rlike(REAL_PATTERN)


def _date_form(t: Column) -> Column:
    """1 for ``yyyy-MM-dd``, 2 for ``M/d/yyyy``, 3 for a month name, else NULL."""
    return (F.when(t.rlike(_ISO), F.lit(1)).when(t.rlike(_US), F.lit(2))
            .when(t.rlike(_NAMED), F.lit(3)))


def _date_tokens(t: Column) -> Column:
    return F.regexp_extract_all(t, F.lit(r"[0-9]+|[A-Za-z]+"), 0)


def _datetime_from_tokens(form: Column, toks: Column) -> Column:
    """Rebuild the timestamp from the number and word tokens of a date text.

    The form fixes which token is the year, month and day; tokens 4-6 are
    the clock and a trailing ``AM``/``PM`` the marker.
    ``try_make_timestamp_ntz`` rejects impossible dates (30 February).
    """
    def tok(i: int) -> Column:
        return F.get(toks, i)

    months = F.array(*[F.lit(n) for n in MONTHS])
    year = F.when(form == 1, tok(0)).otherwise(tok(2)).try_cast("int")
    month = (F.when(form == 1, tok(1).try_cast("int"))
             .when(form == 2, tok(0).try_cast("int"))
             .otherwise(F.array_position(months, F.lower(tok(0))).cast("int")))
    day = F.when(form == 1, tok(2)).otherwise(tok(1)).try_cast("int")
    n = F.size(toks)
    last = F.element_at(toks, -1)
    marker = F.when((n > 3) & last.isin("AM", "PM"), last)
    hour = tok(3).try_cast("int")
    minute = tok(4).try_cast("int")
    second = F.when(tok(5).rlike("^[0-9]+$"), tok(5).try_cast("int"))
    has_time = n > 3
    clock_ok = (
        F.when(~has_time, F.lit(True))
        .when(marker.isNull(), hour <= 23)
        .otherwise((hour >= 1) & (hour <= 12))
        & F.coalesce(minute <= 59, F.lit(True))
        & F.coalesce(second <= 59, F.lit(True))
    )
    hour24 = (
        F.when(~has_time, F.lit(0))
        .when(marker == "AM", hour % 12)
        .when(marker == "PM", hour % 12 + 12)
        .otherwise(hour)
    )
    ts = F.try_make_timestamp_ntz(
        year, month, day, hour24,
        F.coalesce(minute, F.lit(0)),
        F.coalesce(second, F.lit(0)).cast("decimal(8,6)"),
    )
    return F.when(form.isNotNull() & (year >= 1) & clock_ok, ts)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and bind it for ``body`` (a one-element
    ``transform``), so a long expression that uses it several times stays
    small even where the optimizer inlines it into a filter."""
    return F.element_at(F.transform(F.array(value), body), 1)


def parse_datetime(t: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a trimmed DATE/TIME text, else NULL."""
    parts = F.struct(_date_form(t).alias("f"), _date_tokens(t).alias("k"))
    return _let(parts, lambda p: _datetime_from_tokens(p["f"], p["k"]))


def _type_of_trimmed(t: Column) -> Column:
    return (F.when(t == "", F.lit(None).cast("string"))
            .when(is_integer_text(t), F.lit(INTEGER))
            .when(is_real_text(t), F.lit(REAL))
            .when(parse_datetime(t).isNotNull(), F.lit(DATETIME))
            .otherwise(F.lit(TEXT)))


def data_type(value: Column) -> Column:
    """Data type name of a cell value, NULL for NULL or blank cells."""
    return F.when(value.isNotNull(), _let(trimmed(value), _type_of_trimmed))


def datetime_value(value: Column) -> Column:
    """Wall-clock timestamp of a DATE/TIME cell, NULL for other cells."""
    return _let(trimmed(value), parse_datetime)


def with_data_type(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the ``data_type`` column for the cells in column ``value``."""
    return df.withColumn("data_type", data_type(F.col(value)))


def integer_value(value: Column) -> Column:
    """64-bit value of an INTEGER cell, NULL when it does not fit."""
    return F.regexp_replace(trimmed(value), "_", "").try_cast("long")


def number_value(value: Column) -> Column:
    """Double value of an INTEGER or REAL cell (non-finite kept)."""
    t = F.regexp_replace(trimmed(value), "_", "")
    lowered = F.lower(t)
    special = (
        F.when(lowered.rlike(r"^[+]?(inf|infinity)$"), F.lit(float("inf")))
        .when(lowered.rlike(r"^-(inf|infinity)$"), F.lit(float("-inf")))
        .when(lowered.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
    )
    return F.coalesce(special, t.try_cast("double"))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
