"""Recurring due dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def monthly_schedule(start: Column, end: Column, recurs: Column) -> Column:
    """Array of due dates: ``start``, then one month after the previous due date while
    strictly before ``end`` (only where ``recurs`` is true).

    Each date is one month after the *previous* one, so a shortened day sticks:
    31 Jan, 29 Feb, 29 Mar, ...  ``sequence(start, end, interval 1 month)`` would
    return to the 31st, so the dates are folded with ``aggregate`` instead.  The number
    of steps is the calendar-month distance, an upper bound; dates reaching ``end`` are
    dropped.  ``start`` itself is always due.
    """
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    steps = F.when(recurs & (months > 0), months).otherwise(F.lit(0))
    folded = F.aggregate(
        F.array_repeat(F.lit(1), steps),
        F.array(start),
        lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1))),
    )
    return F.filter(folded, lambda d, i: (i == 0) | (d < end))
