"""Learned models over the three businesses, trained and applied with Spark MLlib.

Features are built with DataFrame aggregations and windows over per-customer periods
(never raw rows), so feature tables have one row per customer or customer-month; the
estimators (KMeans, linear and logistic regression, ALS) are MLlib's distributed ones.
Random seeds are fixed so a rerun on the same data gives the same model.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clientele.operators.indexing import dense_index
from clientele.plans.ledger import customer_statement
from clientele.session import checkpointed
from clientele.sources.tables import Tables

LEDGER_KINDS = ("deposits", "purchases", "withdrawals")


# ---------------------------------------------------------------------------------
# Ledger: behaviour segments
# ---------------------------------------------------------------------------------

def _nothing(df: DataFrame, schema: str) -> DataFrame:
    """An empty result, for a model that has no row to learn from."""
    return df.sparkSession.createDataFrame([], schema)


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


def customer_segments(transactions: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group ledger accounts into ``k`` behaviour segments with KMeans.

    Features per account, from its monthly statement (idle months included): mean
    monthly deposits, purchases and withdrawals, rows of other types per month, the
    number of months and the last closing balance; amounts are log-scaled and all
    features standardised so no single one dominates the distance.
    """
    st = customer_statement(transactions)
    per = st.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("deposits").alias("deposits_per_month"),
        F.avg("purchases").alias("purchases_per_month"),
        F.avg("withdrawals").alias("withdrawals_per_month"),
        F.avg("other_rows").alias("other_rows_per_month"),
        F.max_by("closing_balance", "month").alias("closing_balance"),
    )
    feats = per.select(
        "*",
        *[_signed_log(F.col(f"{x}_per_month")).alias(f"_{x}") for x in LEDGER_KINDS],
        F.log1p("other_rows_per_month").alias("_other"),
        F.log1p("months").alias("_months"),
        _signed_log(F.col("closing_balance")).alias("_balance"),
    )
    cols = [f"_{x}" for x in LEDGER_KINDS] + ["_other", "_months", "_balance"]
    # KMeans passes over its input once per iteration: a reliable checkpoint (in the
    # cluster's checkpoint folder) keeps it from recomputing the statements each time.
    vec = checkpointed(VectorAssembler(inputCols=cols, outputCol="_raw").transform(feats))
    if vec.isEmpty():
        return _nothing(vec, "customer_id bigint, segment int, months bigint, deposits_per_month double, purchases_per_month double, withdrawals_per_month double, closing_balance bigint")
    scaled = StandardScaler(inputCol="_raw", outputCol="_f", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_f", predictionCol="segment", maxIter=50).fit(scaled)
    return model.transform(scaled).select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        "months",
        "deposits_per_month",
        "purchases_per_month",
        "withdrawals_per_month",
        F.col("closing_balance").cast("long").alias("closing_balance"),
    )


# ---------------------------------------------------------------------------------
# Ledger: next-month forecast
# ---------------------------------------------------------------------------------

def _lag_features(st: DataFrame) -> DataFrame:
    """Per account-month: for each kind the values of this and the two previous months,
    the mean to date and the number of months so far, plus next month's value."""
    w = Window.partitionBy("customer_id").orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.count(F.lit(1)).over(upto).alias("n")]
    for x in LEDGER_KINDS:
        cols += [
            F.col(x).cast("double").alias(f"{x}_0"),
            F.coalesce(F.lag(x, 1).over(w), F.lit(0)).cast("double").alias(f"{x}_1"),
            F.coalesce(F.lag(x, 2).over(w), F.lit(0)).cast("double").alias(f"{x}_2"),
            F.avg(x).over(upto).alias(f"{x}_mean"),
            F.lead(x, 1).over(w).cast("double").alias(f"{x}_next"),
        ]
    return st.select("customer_id", "month", *cols)


def _to_last_month(st: DataFrame) -> DataFrame:
    """A statement's months and totals, with zeros from an account's last month to the ledger's."""
    end = st.agg(F.max("month")).first()[0]
    idle = st.groupBy("customer_id").agg(F.max("month").alias("last")).where(F.col("last") < F.lit(end))
    months = F.explode(F.expr("sequence(add_months(last, 1), date'%s', interval 1 month)" % (end or "2000-01-01")))
    zeros = idle.select("customer_id", months.alias("month"), *[F.lit(0).cast("long").alias(x) for x in LEDGER_KINDS])
    return st.select("customer_id", "month", *LEDGER_KINDS).unionByName(zeros)


def spend_forecast(transactions: DataFrame) -> DataFrame:
    """Forecast each account's deposits, purchases and withdrawals for the month after
    the ledger's last one.  Months without rows count as zeros, up to the ledger's last.

    For each kind a linear regression is trained over all account-months that have a
    following month, from the month's value, the two before it, the mean to date and
    the history length; the forecast applies it to the ledger's last month and is
    floored at 0.
    """
    feats = checkpointed(_lag_features(_to_last_month(customer_statement(transactions))))
    last = feats.where(F.col(f"{LEDGER_KINDS[0]}_next").isNull())
    if feats.where(F.col(f"{LEDGER_KINDS[0]}_next").isNotNull()).isEmpty():  # no month has a next one: the last month's values stand
        return last.select("customer_id", F.add_months("month", 1).alias("month"), *[F.col(f"{x}_0").alias(x) for x in LEDGER_KINDS])
    for x in LEDGER_KINDS:
        inputs = [f"{x}_0", f"{x}_1", f"{x}_2", f"{x}_mean", "n"]
        asm = VectorAssembler(inputCols=inputs, outputCol="_f")
        train = asm.transform(feats.where(F.col(f"{x}_next").isNotNull()))
        model = LinearRegression(featuresCol="_f", labelCol=f"{x}_next", predictionCol="_p", regParam=0.01).fit(train)
        last = model.transform(asm.transform(last)).withColumn(x, F.greatest("_p", F.lit(0.0))).drop("_f", "_p")
    return last.select("customer_id", F.add_months("month", 1).alias("month"), *LEDGER_KINDS)


# ---------------------------------------------------------------------------------
# Loyalty: next products
# ---------------------------------------------------------------------------------

def next_item_model(purchases: DataFrame, menu: DataFrame, k: int = 5, rank: int = 10, seed: int = 7) -> DataFrame:
    """Recommend each card the ``k`` products it is most likely to buy next.

    Implicit-feedback ALS over purchase counts per (card, product): a card's repeated
    purchases are confidence, not ratings.  Card and product ids are given dense
    integer ids by :func:`~clientele.operators.indexing.dense_index`.  Anonymous
    sales and unknown products are not used.
    """
    known = purchases.where(F.col("customer_id").isNotNull()).join(
        menu.select("product_id"), "product_id", "inner"
    )
    counts = known.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("n"))
    users = dense_index(counts, "customer_id", "u")
    items = dense_index(counts, "product_id", "i")
    ratings = checkpointed(counts.join(users, "customer_id").join(items, "product_id"))
    if ratings.isEmpty():
        return _nothing(ratings, "customer_id string, product_id bigint, product_name string, rank int, score double")
    als = ALS(
        userCol="u", itemCol="i", ratingCol="n", implicitPrefs=True, rank=rank, maxIter=10,
        regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop", nonnegative=True,
    )
    model = als.fit(ratings)
    recs = model.recommendForAllUsers(k).select("u", F.posexplode("recommendations").alias("pos", "r"))
    return (
        recs.join(ratings.select("customer_id", "u").distinct(), "u")
        .join(ratings.select("product_id", F.col("i").alias("_i")).distinct(), F.col("r.i") == F.col("_i"))
        .join(menu.select("product_id", "product_name"), "product_id", "left")
        .select(
            "customer_id", "product_id", "product_name",
            (F.col("pos") + 1).alias("rank"), F.col("r.rating").cast("double").alias("score"),
        )
    )


# ---------------------------------------------------------------------------------
# Subscriptions: churn risk
# ---------------------------------------------------------------------------------

_PAID = (1, 2, 3)


def _churn_features(subs: DataFrame, cutoff) -> DataFrame:
    """Per subscriber paying on ``cutoff``: plan, tenure, changes, days on the plan and
    whether they came back after an earlier churn."""
    dated = subs.where(F.col("start_date").isNotNull() & (F.col("start_date") <= F.lit(cutoff)))
    events = dated.select("customer_id", "start_date", "plan_id").distinct()
    per = events.groupBy("customer_id").agg(
        F.max(F.struct("start_date", "plan_id")).alias("last"),
        F.min("start_date").alias("first_date"),
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("plan_id") == 4).alias("churns"),
    )
    return per.where(F.col("last.plan_id").isin(*_PAID)).select(
        "customer_id",
        F.col("last.plan_id").alias("plan_id"),
        F.datediff(F.lit(cutoff), "first_date").cast("double").alias("tenure_days"),
        F.datediff(F.lit(cutoff), "last.start_date").cast("double").alias("days_on_plan"),
        F.col("changes").cast("double").alias("changes"),
        (F.col("churns") > 0).cast("double").alias("came_back"),
        *[(F.col("last.plan_id") == p).cast("double").alias(f"plan_{p}") for p in _PAID],
    )


_CHURN_INPUTS = ["tenure_days", "days_on_plan", "changes", "came_back"] + [f"plan_{p}" for p in _PAID]


def churn_model(subs: DataFrame, plans: DataFrame | None = None, horizon_months: int = 3, as_of=None) -> DataFrame:
    """Score each paying subscriber's chance of churning within ``horizon_months``.

    A logistic regression is trained on the subscribers paying ``horizon_months``
    before ``as_of`` (default: the table's latest start date), labelled by whether a
    churn row followed within the horizon, and then applied to the subscribers paying
    on ``as_of``.  The latest date is the only value brought to Spark's driver.
    """
    if as_of is None:
        as_of = subs.agg(F.max("start_date")).first()[0] or _dt.date(1970, 1, 1)
    if not isinstance(as_of, _dt.date):
        as_of = _dt.date.fromisoformat(str(as_of))
    train_at = (
        subs.sparkSession.range(1).select(F.add_months(F.lit(as_of), -horizon_months)).first()[0]
    )
    churned = (
        subs.where(
            (F.col("plan_id") == 4) & (F.col("start_date") > F.lit(train_at)) & (F.col("start_date") <= F.lit(as_of))
        )
        .select("customer_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    train = checkpointed(_churn_features(subs, train_at).join(churned, "customer_id", "left").fillna(0.0, ["label"]))
    if train.isEmpty():
        return _nothing(train, "customer_id bigint, plan_id bigint, churn_score double")
    asm = VectorAssembler(inputCols=_CHURN_INPUTS, outputCol="_f")
    model = LogisticRegression(featuresCol="_f", labelCol="label", regParam=0.01, maxIter=100).fit(asm.transform(train))
    scored = model.transform(asm.transform(_churn_features(subs, as_of)))
    return scored.select(
        "customer_id",
        F.col("plan_id").cast("long").alias("plan_id"),
        vector_to_array("probability")[1].alias("churn_score"),
    )


# ---------------------------------------------------------------------------------
# Runners over a data folder: (spark, root) -> DataFrame
# ---------------------------------------------------------------------------------

def run_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(Tables(spark, root).customer_transactions)


def run_spend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return spend_forecast(Tables(spark, root).customer_transactions)


def run_next_item_model(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return next_item_model(t.purchases, t.menu)


def run_churn_model(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return churn_model(t.subscriptions, t.plans)
