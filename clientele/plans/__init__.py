"""The analyses: functions from input DataFrames to lazy result DataFrames.

* :mod:`~clientele.plans.loyalty` -- purchases, menu and members
* :mod:`~clientele.plans.nodes` -- node allocations per region
* :mod:`~clientele.plans.ledger` -- the transaction ledger
* :mod:`~clientele.plans.subscriptions` -- plan changes
* :mod:`~clientele.plans.billing` -- the recurring billing job
* :mod:`~clientele.plans.ingest` -- validation and quarantine of raw rows
* :mod:`~clientele.plans.reports` -- every analysis of a business stored at once
* :mod:`~clientele.plans.runs` -- runners over a data folder that store their outputs
"""
