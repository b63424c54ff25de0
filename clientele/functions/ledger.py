"""Ledger amounts.

The ledger's transaction type gives the sign of the stored (positive) amount.  Types
are compared exactly as stored: other spellings such as 'Deposit' or 'deposit ' and
other types such as 'refund' do not move a balance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three ledger transaction types that move a balance, as stored.
LEDGER_TYPES = ("deposit", "purchase", "withdrawal")


def signed_amount(txn_type: Column | str = "txn_type", amount: Column | str = "txn_amount") -> Column:
    """+amount for 'deposit', -amount for 'purchase' or 'withdrawal', otherwise 0.

    A NULL type or amount gives 0, so sums of signed amounts are never NULL.
    """
    t = F.col(txn_type) if isinstance(txn_type, str) else txn_type
    a = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(t == "deposit", F.coalesce(a, F.lit(0)))
        .when(t.isin("purchase", "withdrawal"), -F.coalesce(a, F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
    )
