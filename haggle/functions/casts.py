"""Parse numbers and dates in marketplace feeds. Malformed input returns null, even in ANSI mode.

Feeds use ``00`` for an unknown day or month. To fit in a date column, these partial dates are encoded with
*marker years*: ``2023.05.00`` becomes 1023-05-01 (month precision) and ``2023.00.00`` becomes 0023-01-01
(year precision). ``date_precision`` and ``unmarked_date`` decode the markers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haggle.functions.expressions import reusable

# Sentinel for dates with an unknown day and month, and the start of the year assumed for all such dates.
YEAR_MARKER = "0023.01.01"
MARKED_YEAR_START = "2023-01-01"


def parse_int_lenient(text: Column | str) -> Column:
    """Parse ASCII digits as a 32-bit integer, allowing a sign and surrounding whitespace and truncating decimals."""
    is_numeric = F.regexp_like(text, F.lit(r"^\s*[+-]?[0-9]+(?:\.[0-9]*)?\s*\z"))
    return F.when(is_numeric, F.substring_index(text, ".", 1).try_cast("int"))


def try_cast_digits(text: Column, data_type: str) -> Column:
    """Cast a string of only ASCII digits to ``data_type``. Return null for other input or on overflow."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(data_type))


def mark_imprecise_date(text: Column) -> Column:
    """Rewrite a ``yyyy.MM.dd`` string with an unknown day or month to use a marker year.

    Any ``00`` triggers the rewrite, so dates from 2000 to 2009 get a meaningless year.
    """
    first_of_month = F.replace(text, F.lit("00"), F.lit("01"))
    return (
        F.when(text.contains("00.00"), YEAR_MARKER)
        .when(text.contains("00"), F.replace(first_of_month, F.lit("20"), F.lit("10")))
        .otherwise(text)
    )


def parse_date_strict(text: Column, separators: str = ".") -> Column:
    """Parse a ``yyyy.MM.dd`` date delimited by any one of ``separators``. Return null if it is invalid."""
    is_well_formed = text.rlike(
        rf"^(?!0000)[0-9]{{4}}([{separators}])[0-9]{{2}}\1[0-9]{{2}}\z"
    )
    return F.when(
        is_well_formed, F.replace(text, F.lit("."), F.lit("-")).try_cast("date")
    )


def format_dotted_date(date: Column) -> Column:
    """Format a date or timestamp in the feed format, ``yyyy.MM.dd``, regardless of time zone."""
    return F.replace(date.cast("date").cast("string"), F.lit("-"), F.lit("."))


def parse_feed_date(text: Column) -> Column:
    """Parse a feed's ``upload_date``, encoding partial dates with marker years."""
    return parse_date_strict(mark_imprecise_date(text))


def is_exact_date(marked: Column | str) -> Column:
    """Return whether the date has day precision, meaning its year is not a marker."""
    return F.year(marked) >= 2000


@reusable
def date_precision(marked: Column | str) -> Column:
    """Return the precision of a marked date: ``day``, ``month``, ``year`` or ``unknown``."""
    year = F.year(marked)
    return (
        F.when(is_exact_date(marked), "day")
        .when(year.between(1020, 1029), "month")
        .when(year == 23, "year")
        .otherwise("unknown")
    )


@reusable
def unmarked_date(marked: Column | str) -> Column:
    """Decode a marked date to the first day of its period, or null if its precision is unknown."""
    precision = date_precision(marked)
    return (
        F.when(precision == "day", F.to_date(marked))
        .when(
            precision == "month",
            F.make_date(F.year(marked) + 1000, F.month(marked), F.lit(1)),
        )
        .when(precision == "year", F.lit(MARKED_YEAR_START).cast("date"))
    )
