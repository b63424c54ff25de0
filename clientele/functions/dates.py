"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names are shown like a fixed-width ``TO_CHAR(date, 'month')``: the full English
# name padded with trailing spaces to 9 characters, the length of "september".
MONTH_NAME_WIDTH = 9


def month_name_lower(d: Column) -> Column:
    """Lower-case English month name padded to 9 characters ('may      ')."""
    return F.rpad(F.lower(F.date_format(d, "MMMM")), MONTH_NAME_WIDTH, " ")


def month_name_upper(d: Column) -> Column:
    """Upper-case English month name padded to 9 characters ('MAY      ')."""
    return F.rpad(F.upper(F.date_format(d, "MMMM")), MONTH_NAME_WIDTH, " ")


def date_in_month(number: Column) -> Column:
    """A date in month ``number`` (1 to 12) of some year, to name months after grouping by number."""
    return F.make_date(F.lit(2000), number, F.lit(1))


def month_start(d: Column) -> Column:
    """First day of the month of ``d``, as a date."""
    return F.trunc(d, "month")
