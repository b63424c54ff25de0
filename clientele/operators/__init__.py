"""Reusable operators built from built-in DataFrame operations.

Each takes column names as arguments, so it serves tables other than the ones the
analyses were written for.
"""

from clientele.operators.asof import nearest_event
from clientele.operators.durations import closed_durations
from clientele.operators.events import collapse_copies, next_in_order, state_changes
from clientele.operators.histogram import histogram
from clientele.operators.indexing import dense_index
from clientele.operators.periods import fill_periods, running_balance, running_total
from clientele.operators.ranking import nth_per_group
from clientele.operators.schedules import monthly_schedule
from clientele.operators.snapshots import state_as_of

__all__ = [
    "closed_durations",
    "collapse_copies",
    "dense_index",
    "fill_periods",
    "histogram",
    "monthly_schedule",
    "nearest_event",
    "next_in_order",
    "nth_per_group",
    "running_balance",
    "running_total",
    "state_as_of",
    "state_changes",
]
