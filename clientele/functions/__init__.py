"""Column expressions shared by the analyses (all built-in Spark functions)."""

from clientele.functions.numeric import exact_mean, exact_pct, int_div
from clientele.functions.dates import (
    month_name_lower,
    month_name_upper,
    month_start,
)
from clientele.functions.ledger import LEDGER_TYPES, signed_amount

__all__ = [
    "exact_mean",
    "exact_pct",
    "int_div",
    "month_name_lower",
    "month_name_upper",
    "month_start",
    "LEDGER_TYPES",
    "signed_amount",
]
