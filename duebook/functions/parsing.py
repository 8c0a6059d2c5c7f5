"""Parse typed values from exported strings. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
DEFAULT_FORMAT = "default"
NAMED_FORMATS = ("fraction", "month_name", "day_first")

_TIME_OF_DAY = r"((?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?) *\z"
_YEAR = r"(?!0000)([0-9]{4})"
_YEAR_FIRST = rf"^ *{_YEAR}-[0-9]{{2}}-[0-9]{{2}}{_TIME_OF_DAY}"
_MONTH_FIRST = rf"^ *([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR}{_TIME_OF_DAY}"
_DAY_FIRST = rf"^ *([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR} *\z"
_MONTH_NAME = rf"^ *([0-9]{{1,2}})-([A-Za-z]{{3}})-{_YEAR} *\z"
_FRACTION = r"^(.*:[0-9]{2}:[0-9]{2})\.([0-9]{1,6}) *\z"
_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_AMOUNT = r"^ *[+-]?[0-9]{1,15}(?:\.[0-9]+)? *\z"
_INTEGER = r"^-?[0-9]{1,9}\z"


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-MM-dd`` or ``M/d/yyyy``, with an optional ``H:mm`` or ``H:mm:ss`` after a space or ``T``.

    Values are parsed independently, so a file may mix formats. ``formats`` lists fallback formats for
    :func:`parse_with_format`, tried in order on values that are still unparsed.
    """
    return F.coalesce(
        *(parse_with_format(text, fmt) for fmt in (DEFAULT_FORMAT, *formats))
    )


def parse_with_format(text: Column, fmt: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern or one of these named formats.

    - ``default``: the built-in formats of :func:`parse_timestamp`
    - ``fraction``: a default format with seconds, followed by a decimal point and up to six digits
    - ``month_name``: ``18-Sep-2025``, with case-insensitive English month abbreviations
    - ``day_first``: ``18/9/2025``
    """
    match fmt:
        case "default":
            month_first = F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2$4")
            timestamp = F.when(text.rlike(_YEAR_FIRST), text).when(
                text.rlike(_MONTH_FIRST), month_first
            )
        case "fraction":
            base, fraction = (
                F.regexp_extract(text, _FRACTION, group) for group in (1, 2)
            )
            timestamp = F.timestamp_add(
                "microsecond",
                F.rpad(fraction, 6, "0").cast("int"),
                parse_timestamp(base),
            )
        case "month_name":
            day, month, year = (
                F.regexp_extract(text, _MONTH_NAME, group) for group in (1, 2, 3)
            )
            timestamp = F.concat_ws(
                "-", year, F.array_position(F.lit(_MONTHS), F.lower(month)), day
            )
        case "day_first":
            timestamp = F.when(
                text.rlike(_DAY_FIRST), F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1")
            )
        case pattern:
            timestamp = F.try_to_timestamp(F.trim(text), F.lit(pattern))
    return timestamp.try_cast("timestamp_ntz")


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a value with :func:`parse_timestamp` and cast it to a date."""
    return parse_timestamp(text, formats).cast("date")


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal to two places, rounding half away from zero. Values such as ``1,200`` return null."""
    return F.when(text.rlike(_AMOUNT), text).try_cast(AMOUNT_TYPE)


def parse_integer(text: Column) -> Column:
    """Parse an integer of one to nine digits with an optional minus sign."""
    return F.when(text.rlike(_INTEGER), text).cast("int")
