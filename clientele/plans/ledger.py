"""Transaction ledger analyses.

``customer_transactions`` has one row per ledger entry and no key: exact repeats and
re-deliveries count each time.  The type gives the sign of the stored amount; only the
exact spellings 'deposit', 'purchase' and 'withdrawal' move a balance.

One account may hold a large share of all rows, so every per-account result is built
from per (account, day) or (account, month) partial aggregates: map-side combining
shrinks a busy account to one row per period before anything is shuffled by account,
and per-account windows then run over at most one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clientele.functions.dates import date_in_month, month_name_lower, month_start
from clientele.functions.ledger import signed_amount
from clientele.functions.numeric import exact_pct, int_div
from clientele.operators.periods import fill_periods, running_balance, running_total
from clientele.sources.sinks import read_current, replace_table
from clientele.sources.tables import Tables


def _is(kind: str):
    return F.col("txn_type") == F.lit(kind)


def txn_summary(transactions: DataFrame) -> DataFrame:
    """Row count and unsigned amount total per transaction type as stored."""
    return transactions.groupBy("txn_type").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amount").cast("long").alias("total_amount")
    )


TXN_SUMMARY_SQL = """
SELECT txn_type, COUNT(*) AS txn_count, CAST(SUM(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY txn_type
"""


def avg_deposits(transactions: DataFrame) -> DataFrame:
    """Mean number of deposits and mean deposited total per depositing account."""
    per = (
        transactions.where(_is("deposit"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("total"))
    )
    return per.groupBy(F.lit("deposit").alias("txn_type")).agg(
        F.avg("n").alias("avg_deposit_count"), F.avg("total").cast("double").alias("avg_deposit_amount")
    )


AVG_DEPOSITS_SQL = """
WITH d AS (
  SELECT customer_id, COUNT(*) AS n, SUM(txn_amount) AS total
  FROM customer_transactions WHERE txn_type = 'deposit' GROUP BY customer_id
)
SELECT 'deposit' AS txn_type, AVG(n)::DOUBLE AS avg_deposit_count, AVG(total)::DOUBLE AS avg_deposit_amount
FROM d HAVING COUNT(*) > 0
"""


def _active(transactions: DataFrame, month) -> DataFrame:
    per = transactions.groupBy("customer_id", month.alias("month")).agg(
        F.count_if(_is("deposit")).alias("dep"),
        F.count_if(_is("purchase")).alias("pur"),
        F.count_if(_is("withdrawal")).alias("wd"),
    )
    qualifies = (F.col("dep") > 1) & ((F.col("pur") == 1) | (F.col("wd") == 1))
    return per.where(qualifies).groupBy("month").agg(F.count(F.lit(1)).alias("customer_count"))


def monthly_active(transactions: DataFrame) -> DataFrame:
    """Accounts per month name (years merged) with more than one deposit and exactly
    one purchase or exactly one withdrawal; largest first."""
    active = _active(transactions, F.month("txn_date"))
    return active.withColumn("month", month_name_lower(date_in_month(F.col("month")))).orderBy(
        F.col("customer_count").desc(), "month"
    )


MONTHLY_ACTIVE_SQL = """
WITH c AS (
  SELECT customer_id, RPAD(LOWER(STRFTIME(txn_date, '%B')), 9, ' ') AS month,
         COUNT(CASE WHEN txn_type = 'deposit' THEN 1 END) AS dep,
         COUNT(CASE WHEN txn_type = 'purchase' THEN 1 END) AS pur,
         COUNT(CASE WHEN txn_type = 'withdrawal' THEN 1 END) AS wd
  FROM customer_transactions GROUP BY ALL
)
SELECT month, COUNT(*) AS customer_count FROM c
WHERE dep > 1 AND (pur = 1 OR wd = 1) GROUP BY month ORDER BY customer_count DESC
"""


def monthly_active_calendar(transactions: DataFrame) -> DataFrame:
    """As :func:`monthly_active`, per calendar month (its first day)."""
    return _active(transactions, month_start(F.col("txn_date")))


MONTHLY_ACTIVE_CALENDAR_SQL = """
WITH c AS (
  SELECT customer_id, CAST(DATE_TRUNC('month', txn_date) AS DATE) AS month,
         COUNT(CASE WHEN txn_type = 'deposit' THEN 1 END) AS dep,
         COUNT(CASE WHEN txn_type = 'purchase' THEN 1 END) AS pur,
         COUNT(CASE WHEN txn_type = 'withdrawal' THEN 1 END) AS wd
  FROM customer_transactions GROUP BY ALL
)
SELECT month, COUNT(*) AS customer_count FROM c
WHERE dep > 1 AND (pur = 1 OR wd = 1) GROUP BY month
"""


def closing_balance(transactions: DataFrame) -> DataFrame:
    """Running balance per account over month *names* in alphabetical order (april,
    august, december, ...), years merged; idle months are absent.

    Each of the three type totals treats other rows as 0, so a month's net is NULL
    only when all its rows are of one type and have NULL amounts.
    """
    zero = F.lit(0)
    per = transactions.groupBy("customer_id", F.month("txn_date").alias("month")).agg(
        (
            F.sum(F.when(_is("deposit"), F.col("txn_amount")).otherwise(zero))
            - F.sum(F.when(_is("purchase"), F.col("txn_amount")).otherwise(zero))
            - F.sum(F.when(_is("withdrawal"), F.col("txn_amount")).otherwise(zero))
        ).alias("net")
    ).withColumn("month", month_name_lower(date_in_month(F.col("month"))))
    w = Window.partitionBy("customer_id").orderBy("month")
    return per.select("customer_id", "month", F.sum("net").over(w).cast("long").alias("closing_balance"))


CLOSING_BALANCE_SQL = """
WITH m AS (
  SELECT customer_id, RPAD(LOWER(STRFTIME(txn_date, '%B')), 9, ' ') AS month,
         SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount ELSE 0 END)
       - SUM(CASE WHEN txn_type = 'purchase' THEN txn_amount ELSE 0 END)
       - SUM(CASE WHEN txn_type = 'withdrawal' THEN txn_amount ELSE 0 END) AS net
  FROM customer_transactions GROUP BY ALL
)
SELECT customer_id, month, CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS closing_balance
FROM m
"""


def monthly_nets(transactions: DataFrame) -> DataFrame:
    """Signed net per (account, calendar month) with at least one row."""
    return transactions.groupBy("customer_id", month_start(F.col("txn_date")).alias("month")).agg(
        F.sum(signed_amount()).cast("long").alias("net")
    )


def closing_balance_calendar(transactions: DataFrame) -> DataFrame:
    """Month-end balance per account for every calendar month from its first to its
    last month of activity, idle months included."""
    bal = running_balance(transactions, "customer_id", "txn_date", signed_amount(), unit="month")
    return bal.select(
        "customer_id", F.col("period").alias("month"), F.col("closing_balance").cast("long").alias("closing_balance")
    )


_SIGNED_SQL = (
    "CASE WHEN txn_type = 'deposit' THEN COALESCE(txn_amount, 0) "
    "WHEN txn_type IN ('purchase', 'withdrawal') THEN -COALESCE(txn_amount, 0) ELSE 0 END"
)

CLOSING_BALANCE_CALENDAR_SQL = f"""
WITH b AS (
  SELECT customer_id, CAST(DATE_TRUNC('month', MIN(txn_date)) AS DATE) AS f,
         CAST(DATE_TRUNC('month', MAX(txn_date)) AS DATE) AS l
  FROM customer_transactions GROUP BY customer_id
), s AS (
  SELECT customer_id, CAST(UNNEST(GENERATE_SERIES(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM b
), t AS (
  SELECT customer_id, txn_date, {_SIGNED_SQL} AS amt FROM customer_transactions
)
SELECT s.customer_id, s.month,
       CAST((SELECT COALESCE(SUM(t.amt), 0) FROM t WHERE t.customer_id = s.customer_id
             AND t.txn_date <= LAST_DAY(s.month)) AS BIGINT) AS closing_balance
FROM s
"""


def balance_growth_share(transactions: DataFrame, pct=5) -> DataFrame:
    """Share of accounts whose month-end balance grew by more than ``pct`` percent from
    their first to their last month.

    The first month's balance is that month's net and the last month's is the
    account's whole signed total, so no gap-filled series is needed.
    """
    per = monthly_nets(transactions).groupBy("customer_id").agg(
        F.min_by("net", "month").alias("first"), F.sum("net").alias("last")
    )
    grew = F.lit(100) * (F.col("last") - F.col("first")) > F.lit(pct) * F.abs(F.col("first"))
    agg = per.agg(F.count_if(grew).alias("grown"), F.count(F.lit(1)).alias("total_customers"))
    return agg.select("grown", "total_customers", exact_pct(F.col("grown"), F.col("total_customers")).alias("percentage"))


BALANCE_GROWTH_SHARE_SQL = f"""
WITH m AS (
  SELECT customer_id, DATE_TRUNC('month', txn_date) AS month, SUM({_SIGNED_SQL}) AS net
  FROM customer_transactions GROUP BY ALL
), c AS (
  SELECT customer_id, ARG_MIN(net, month) AS f, SUM(net) AS l FROM m GROUP BY customer_id
), g AS (
  SELECT COUNT(CASE WHEN 100 * (l - f) > 5 * ABS(f) THEN 1 END) AS grown, COUNT(*) AS total_customers FROM c
)
SELECT grown, total_customers,
       CASE WHEN total_customers = 0 THEN NULL
            ELSE ((2000 * grown + total_customers) // (2 * total_customers)) / 10.0 END::DOUBLE AS percentage
FROM g
"""


def customer_statement(transactions: DataFrame) -> DataFrame:
    """Monthly statement per account for every month from its first to its last:
    type totals, rows of other types, net and closing balance."""
    per = transactions.groupBy("customer_id", month_start(F.col("txn_date")).alias("month")).agg(
        F.coalesce(F.sum(F.when(_is("deposit"), F.col("txn_amount"))), F.lit(0)).cast("long").alias("deposits"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("txn_amount"))), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.sum(F.when(_is("withdrawal"), F.col("txn_amount"))), F.lit(0)).cast("long").alias("withdrawals"),
        F.count_if(
            F.col("txn_type").isNull() | ~F.col("txn_type").isin("deposit", "purchase", "withdrawal")
        ).alias("other_rows"),
    )
    netted = per.withColumn("net", F.col("deposits") - F.col("purchases") - F.col("withdrawals"))
    balances = running_total(netted, "customer_id", "month", "net", "closing_balance")
    totals = ["deposits", "purchases", "withdrawals", "other_rows", "net"]
    out = fill_periods(balances, "customer_id", "month", totals, carried=["closing_balance"])
    return out.select(
        "customer_id",
        "month",
        F.col("deposits").cast("long").alias("deposits"),
        F.col("purchases").cast("long").alias("purchases"),
        F.col("withdrawals").cast("long").alias("withdrawals"),
        F.col("other_rows").cast("long").alias("other_rows"),
        F.col("net").cast("long").alias("net"),
        F.col("closing_balance").cast("long").alias("closing_balance"),
    )


CUSTOMER_STATEMENT_SQL = """
WITH b AS (
  SELECT customer_id, CAST(DATE_TRUNC('month', MIN(txn_date)) AS DATE) AS f,
         CAST(DATE_TRUNC('month', MAX(txn_date)) AS DATE) AS l
  FROM customer_transactions GROUP BY customer_id
), s AS (
  SELECT customer_id, CAST(UNNEST(GENERATE_SERIES(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM b
), m AS (
  SELECT customer_id, CAST(DATE_TRUNC('month', txn_date) AS DATE) AS month,
         COALESCE(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount END), 0) AS deposits,
         COALESCE(SUM(CASE WHEN txn_type = 'purchase' THEN txn_amount END), 0) AS purchases,
         COALESCE(SUM(CASE WHEN txn_type = 'withdrawal' THEN txn_amount END), 0) AS withdrawals,
         COUNT(CASE WHEN txn_type IS NULL OR txn_type NOT IN ('deposit', 'purchase', 'withdrawal') THEN 1 END) AS other_rows
  FROM customer_transactions GROUP BY ALL
), j AS (
  SELECT s.customer_id, s.month, COALESCE(m.deposits, 0) AS deposits, COALESCE(m.purchases, 0) AS purchases,
         COALESCE(m.withdrawals, 0) AS withdrawals, COALESCE(m.other_rows, 0) AS other_rows
  FROM s LEFT JOIN m ON s.customer_id = m.customer_id AND s.month = m.month
)
SELECT customer_id, month, deposits::BIGINT AS deposits, purchases::BIGINT AS purchases,
       withdrawals::BIGINT AS withdrawals, other_rows::BIGINT AS other_rows,
       (deposits - purchases - withdrawals)::BIGINT AS net,
       SUM(deposits - purchases - withdrawals) OVER (PARTITION BY customer_id ORDER BY month)::BIGINT AS closing_balance
FROM j
"""


def monthly_net_flow(transactions: DataFrame) -> DataFrame:
    """Money in and out of the ledger per calendar month, with active accounts."""
    agg = transactions.groupBy(month_start(F.col("txn_date")).alias("month")).agg(
        F.coalesce(F.sum(F.when(_is("deposit"), F.col("txn_amount"))), F.lit(0)).cast("long").alias("deposits"),
        F.coalesce(F.sum(F.when(_is("purchase"), F.col("txn_amount"))), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.sum(F.when(_is("withdrawal"), F.col("txn_amount"))), F.lit(0)).cast("long").alias("withdrawals"),
        F.count_distinct("customer_id").alias("active_customers"),
    )
    return agg.select(
        "month", "deposits", "purchases", "withdrawals",
        (F.col("deposits") - F.col("purchases") - F.col("withdrawals")).alias("net"),
        "active_customers",
    )


MONTHLY_NET_FLOW_SQL = """
SELECT CAST(DATE_TRUNC('month', txn_date) AS DATE) AS month,
       COALESCE(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount END), 0)::BIGINT AS deposits,
       COALESCE(SUM(CASE WHEN txn_type = 'purchase' THEN txn_amount END), 0)::BIGINT AS purchases,
       COALESCE(SUM(CASE WHEN txn_type = 'withdrawal' THEN txn_amount END), 0)::BIGINT AS withdrawals,
       (COALESCE(SUM(CASE WHEN txn_type = 'deposit' THEN txn_amount END), 0)
        - COALESCE(SUM(CASE WHEN txn_type = 'purchase' THEN txn_amount END), 0)
        - COALESCE(SUM(CASE WHEN txn_type = 'withdrawal' THEN txn_amount END), 0))::BIGINT AS net,
       COUNT(DISTINCT customer_id) AS active_customers
FROM customer_transactions GROUP BY 1
"""


def negative_balances(transactions: DataFrame) -> DataFrame:
    """Accounts whose month-end balance fell below zero: first such month, lowest
    month-end balance and number of such months (idle months included)."""
    bal = closing_balance_calendar(transactions).where(F.col("closing_balance") < 0)
    return bal.groupBy("customer_id").agg(
        F.min("month").alias("first_negative_month"),
        F.min("closing_balance").alias("min_balance"),
        F.count(F.lit(1)).alias("negative_months"),
    )


NEGATIVE_BALANCES_SQL = f"""
WITH b AS (
  SELECT customer_id, CAST(DATE_TRUNC('month', MIN(txn_date)) AS DATE) AS f,
         CAST(DATE_TRUNC('month', MAX(txn_date)) AS DATE) AS l
  FROM customer_transactions GROUP BY customer_id
), s AS (
  SELECT customer_id, CAST(UNNEST(GENERATE_SERIES(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM b
), m AS (
  SELECT customer_id, CAST(DATE_TRUNC('month', txn_date) AS DATE) AS month, SUM({_SIGNED_SQL}) AS net
  FROM customer_transactions GROUP BY ALL
), c AS (
  SELECT s.customer_id, s.month,
         SUM(COALESCE(m.net, 0)) OVER (PARTITION BY s.customer_id ORDER BY s.month) AS bal
  FROM s LEFT JOIN m ON s.customer_id = m.customer_id AND s.month = m.month
)
SELECT customer_id, MIN(month) AS first_negative_month, MIN(bal)::BIGINT AS min_balance, COUNT(*) AS negative_months
FROM c WHERE bal < 0 GROUP BY customer_id
"""


def daily_running_balance(transactions: DataFrame) -> DataFrame:
    """Balance per account after each day with ledger activity."""
    per = transactions.groupBy("customer_id", "txn_date").agg(F.sum(signed_amount()).cast("long").alias("day_net"))
    return running_total(per, "customer_id", "txn_date", "day_net", "balance").select(
        "customer_id", "txn_date", "day_net", F.col("balance").cast("long").alias("balance")
    )


DAILY_RUNNING_BALANCE_SQL = f"""
WITH d AS (
  SELECT customer_id, txn_date, SUM({_SIGNED_SQL})::BIGINT AS day_net FROM customer_transactions GROUP BY ALL
)
SELECT customer_id, txn_date, day_net,
       SUM(day_net) OVER (PARTITION BY customer_id ORDER BY txn_date)::BIGINT AS balance
FROM d
"""


def approx_monthly_customers(transactions: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct active accounts per calendar month.

    One HyperLogLog sketch (``hll_sketch_agg``) per month, of fixed size whatever the
    number of accounts, merged map-side; with ``lg_k`` 16 the relative standard error
    is about 0.4%, so 2% is about five standard errors.  Small months are counted
    exactly by the sketch's list mode.
    """
    return transactions.groupBy(month_start(F.col("txn_date")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("est_customers")
    )


# ---------------------------------------------------------------------------------
# Runners over a data folder: (spark, root) -> DataFrame
# ---------------------------------------------------------------------------------

def _txns(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).customer_transactions


def run_txn_summary(spark: SparkSession, root: str) -> DataFrame:
    return txn_summary(_txns(spark, root))


def run_avg_deposits(spark: SparkSession, root: str) -> DataFrame:
    return avg_deposits(_txns(spark, root))


def run_monthly_active(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active(_txns(spark, root))


def run_monthly_active_calendar(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active_calendar(_txns(spark, root))


def run_closing_balance(spark: SparkSession, root: str) -> DataFrame:
    return closing_balance(_txns(spark, root))


def run_closing_balance_calendar(spark: SparkSession, root: str) -> DataFrame:
    return closing_balance_calendar(_txns(spark, root))


def run_balance_growth_share(spark: SparkSession, root: str) -> DataFrame:
    return balance_growth_share(_txns(spark, root))


def run_monthly_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return monthly_net_flow(_txns(spark, root))


def run_negative_balances(spark: SparkSession, root: str) -> DataFrame:
    return negative_balances(_txns(spark, root))


def run_daily_running_balance(spark: SparkSession, root: str) -> DataFrame:
    return daily_running_balance(_txns(spark, root))


def run_approx_monthly_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx_monthly_customers(_txns(spark, root))


def store_customer_statement(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Compute the monthly statements from the ledger under ``root``, store them at
    ``out`` (replacing an earlier run) and return the stored table."""
    replace_table(customer_statement(_txns(spark, root)), out)
    return read_current(spark, out)


def dormant_accounts(transactions: DataFrame, months: int = 3) -> DataFrame:
    """Accounts without ledger rows in the ``months`` calendar months up to and
    including the ledger's last month, with their last row's date, the whole months
    idle since, and their balance (the signed sum of all their rows)."""
    per = transactions.groupBy("customer_id").agg(
        F.max("txn_date").alias("last_txn_date"), F.sum(signed_amount()).cast("long").alias("balance")
    )
    last_month = transactions.select(month_start(F.max("txn_date"))).scalar()
    idle = (
        (F.year(last_month) - F.year("last_txn_date")) * 12 + F.month(last_month) - F.month("last_txn_date")
    ).cast("int")
    return per.select("customer_id", "last_txn_date", idle.alias("months_idle"), "balance").where(
        F.col("months_idle") >= F.lit(months)
    )


DORMANT_ACCOUNTS_SQL = f"""
WITH p AS (
  SELECT customer_id, MAX(txn_date) AS last_txn_date, CAST(SUM({_SIGNED_SQL}) AS BIGINT) AS balance
  FROM customer_transactions GROUP BY customer_id
), l AS (SELECT MAX(txn_date) AS m FROM customer_transactions)
SELECT customer_id, last_txn_date,
       CAST((YEAR(l.m) - YEAR(last_txn_date)) * 12 + MONTH(l.m) - MONTH(last_txn_date) AS INTEGER) AS months_idle,
       balance
FROM p, l
WHERE (YEAR(l.m) - YEAR(last_txn_date)) * 12 + MONTH(l.m) - MONTH(last_txn_date) >= 3
"""


def run_dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    return dormant_accounts(_txns(spark, root))


# Balances whose difference is below 2**SPAN_BITS are ranked together.
SPAN_BITS = 10


def balance_percentiles(transactions: DataFrame) -> DataFrame:
    """Median, 80th and 95th percentile of month-end balances over all active accounts,
    per calendar month; exact and interpolated between neighbours.

    Balances are counted per value, then per span of neighbouring values.  Running totals
    over the spans, and inside each span, give every balance its place in the month's
    order, so that no task holds all balances of a month.
    """
    counts = (
        closing_balance_calendar(transactions)
        .groupBy("month", F.col("closing_balance").alias("balance"), F.shiftright("closing_balance", SPAN_BITS).alias("span"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    month = Window.partitionBy("month")
    earlier = month.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.groupBy("month", "span").agg(F.sum("n").alias("n")).select(
        "month", "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(month).alias("accounts")
    )
    inside = Window.partitionBy("month", "span").orderBy("balance").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.join(spans, ["month", "span"]).withColumn("upto", F.col("before") + F.sum("n").over(inside))

    found, names = [], {"median": 50, "percentile_80": 80, "percentile_95": 95}
    for name, percent in names.items():
        place = percent * (F.col("accounts") - 1)  # in hundredths
        for side, at in (("low", int_div(place, F.lit(100))), ("high", int_div(place + 99, F.lit(100)))):
            here = (at >= F.col("upto") - F.col("n")) & (at < F.col("upto"))
            found.append(F.max(F.when(here, F.col("balance"))).alias(f"{name}_{side}"))
    values = [
        ((100 * F.col(f"{name}_low") + percent * (F.col("accounts") - 1) % 100 * (F.col(f"{name}_high") - F.col(f"{name}_low"))) / 100).alias(name)
        for name, percent in names.items()
    ]
    return placed.groupBy("month", "accounts").agg(*found).select("month", "accounts", *values)


BALANCE_PERCENTILES_SQL = f"""
WITH b AS ({CLOSING_BALANCE_CALENDAR_SQL})
SELECT month, COUNT(*) AS accounts, ROUND(QUANTILE_CONT(closing_balance, 0.5), 2)::DOUBLE AS median,
       ROUND(QUANTILE_CONT(closing_balance, 0.8), 2)::DOUBLE AS percentile_80,
       ROUND(QUANTILE_CONT(closing_balance, 0.95), 2)::DOUBLE AS percentile_95
FROM b GROUP BY month
"""


def average_daily_balance(transactions: DataFrame) -> DataFrame:
    """Mean and lowest end-of-day balance per account and calendar month, from the account's
    first day to the end of its last month; days without ledger rows count.

    No row per day is made: an entry adds to the balance of every day left in its month, and
    a month without entries keeps the balance before it.
    """
    left = F.datediff(F.last_day("txn_date"), "txn_date") + 1
    per = daily_running_balance(transactions).groupBy("customer_id", month_start(F.col("txn_date")).alias("month")).agg(
        F.min("txn_date").alias("first_day"),
        F.sum("day_net").alias("net"),
        F.sum(F.col("day_net") * left).alias("added"),
        F.max_by("balance", "txn_date").alias("closing"),
        F.min("balance").alias("lowest"),
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    begins = F.lag("month").over(w).isNull()
    opening, length = F.col("closing") - F.col("net"), F.dayofmonth(F.last_day("month"))
    active = per.select(
        "customer_id", "month", "closing",
        F.when(begins, F.datediff(F.last_day("month"), "first_day") + 1).otherwise(length).alias("days"),
        (opening * length + F.col("added")).alias("total"),
        F.least("lowest", F.when(~begins & (F.col("first_day") > F.col("month")), opening)).alias("lowest"),
        F.coalesce(F.add_months(F.lead("month").over(w), -1), F.col("month")).alias("until"),
    )
    months = active.withColumn("at", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    idle = F.col("at") > F.col("month")
    return months.select(
        "customer_id",
        F.col("at").alias("month"),
        F.when(idle, F.dayofmonth(F.last_day("at"))).otherwise(F.col("days")).cast("int").alias("days"),
        F.when(idle, F.col("closing").cast("double")).otherwise(F.col("total") / F.col("days")).alias("avg_balance"),
        F.when(idle, F.col("closing")).otherwise(F.col("lowest")).cast("long").alias("min_balance"),
    )


AVERAGE_DAILY_BALANCE_SQL = f"""
WITH d AS (
  SELECT customer_id, txn_date AS day, SUM({_SIGNED_SQL}) AS net FROM customer_transactions GROUP BY ALL
), s AS (
  SELECT customer_id, CAST(UNNEST(GENERATE_SERIES(MIN(day), LAST_DAY(MAX(day)), INTERVAL 1 DAY)) AS DATE) AS day
  FROM d GROUP BY customer_id
), b AS (
  SELECT s.customer_id, s.day, SUM(COALESCE(d.net, 0)) OVER (PARTITION BY s.customer_id ORDER BY s.day) AS balance
  FROM s LEFT JOIN d ON s.customer_id = d.customer_id AND s.day = d.day
)
SELECT customer_id, CAST(DATE_TRUNC('month', day) AS DATE) AS month, COUNT(*)::INTEGER AS days,
       AVG(balance)::DOUBLE AS avg_balance, MIN(balance)::BIGINT AS min_balance
FROM b GROUP BY ALL
"""


def restated_balances(transactions: DataFrame, allowance: int = 15) -> DataFrame:
    """Month-end balances as reported ``allowance`` days into the next month against those
    known now, for every account and month that rows loaded later have changed.

    A late row is missing from the reports of a run of months: from its own to the last one
    reported before it was loaded.  Late rows are summed per such run before it is spelled out.
    """
    reported = F.trunc(F.date_sub(F.col("loaded_at").cast("date"), allowance), "month")
    runs = (
        transactions.select("customer_id", month_start(F.col("txn_date")).alias("first"), F.add_months(reported, -1).alias("last"), signed_amount().alias("amount"))
        .where("first <= last")
        .groupBy("customer_id", "first", "last")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows"))
    )
    late = (
        runs.select("customer_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"), "amount", "rows")
        .groupBy("customer_id", "month")
        .agg(F.sum("amount").alias("amount"), F.sum("rows").alias("late_rows"))
        .where("amount <> 0")
    )
    return closing_balance_calendar(transactions).join(late, ["customer_id", "month"]).select(
        "customer_id", "month",
        (F.col("closing_balance") - F.col("amount")).cast("long").alias("reported_balance"),
        F.col("closing_balance").alias("current_balance"),
        "late_rows",
    )


RESTATED_BALANCES_SQL = f"""
WITH s AS (
  SELECT customer_id, CAST(UNNEST(GENERATE_SERIES(DATE_TRUNC('month', MIN(txn_date)), MAX(txn_date), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM customer_transactions GROUP BY customer_id
), r AS (
  SELECT s.customer_id, s.month, {_SIGNED_SQL} AS amount,
         t.loaded_at < s.month + INTERVAL 1 MONTH + INTERVAL 15 DAY AS in_time
  FROM s JOIN customer_transactions t ON t.customer_id = s.customer_id AND t.txn_date <= LAST_DAY(s.month)
)
SELECT customer_id, month, COALESCE(SUM(amount) FILTER (WHERE in_time), 0)::BIGINT AS reported_balance,
       SUM(amount)::BIGINT AS current_balance, COUNT(*) FILTER (WHERE NOT in_time) AS late_rows
FROM r GROUP BY ALL HAVING reported_balance <> current_balance
"""


def run_balance_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return balance_percentiles(_txns(spark, root))


def run_average_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    return average_daily_balance(_txns(spark, root))


def store_restated_balances(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Store the restated months of the ledger under ``root`` at ``out`` (replacing an
    earlier run) and return the stored table."""
    replace_table(restated_balances(_txns(spark, root)), out)
    return read_current(spark, out)
