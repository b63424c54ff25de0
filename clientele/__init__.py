"""clientele: customer analytics on Spark.

Three families of analyses over eight tables:

* loyalty   -- purchases of a restaurant loyalty programme (``purchases``, ``menu``,
  ``members``): spend, visits, favourite products, behaviour around enrolment, points.
* nodes / ledger -- an account provider's node allocations (``customer_nodes``,
  ``regions``) and transaction ledger (``customer_transactions``): allocation lengths,
  monthly activity, running balances.
* subscriptions -- a subscription service's plan changes (``subscriptions``,
  ``plans``): churn, conversion, plan snapshots, upgrade timing, recurring billing.

Every analysis is a function from DataFrames to a lazy DataFrame built from built-in
Spark operators, so Catalyst plans it and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
