"""Incremental jobs over arriving rows.

Each job streams a landing folder of Parquet files in arrival order and appends what the new
rows contribute, in a narrow form, to a Parquet table.  The cost of a micro-batch follows its
own rows alone.  The current result is one aggregation over that table; the function returns
it, and it can be read at any time, also while a batch is written.

Progress is kept by Spark: its file sink records which files belong to finished batches and
readers take only those, so a restart from the checkpoint neither loses nor repeats rows.
Late rows need no handling of their own, as they join the aggregation like all others.

Every job runs with ``trigger(availableNow=True)``: it processes all rows available at
start, in as many micro-batches as ``max_files_per_trigger`` gives, then stops.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clientele.functions.dates import month_start
from clientele.functions.ledger import signed_amount
from clientele.sources.schemas import schema_of

# Files that one micro-batch takes at most, so that a full landing folder is read in parts.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files at ``source`` (a folder or a glob) with ``table``'s schema."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def append_new(rows: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append the rows that have arrived to the table at ``out``; returns the whole table."""
    query = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    try:
        return rows.sparkSession.read.schema(rows.schema).parquet(out)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows.sparkSession.createDataFrame([], rows.schema)  # nothing has arrived yet


def stream_points(
    spark: SparkSession,
    source: str,
    menu: DataFrame,
    out: str,
    checkpoint: str,
    bonus_id: int = 1,
    rate: int = 10,
    multiplier: int = 2,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Reward points per card id, kept up to date as purchases arrive.

    ``menu`` is static and joined to the stream map-side.  The table holds the points that
    each purchase earned.
    """
    bought = read_stream(spark, source, "purchases", max_files_per_trigger).select("customer_id", "product_id")
    priced = bought.join(menu.select("product_id", "price"), "product_id", "left")
    times = F.when(F.col("product_id") == bonus_id, F.lit(rate * multiplier)).otherwise(F.lit(rate))
    earned = append_new(priced.select("customer_id", (F.col("price") * times).cast("long").alias("points")), out, checkpoint)
    return earned.groupBy("customer_id").agg(F.sum("points").alias("points"))


def stream_closing_balance(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Monthly net and closing balance per account, maintained as ledger rows arrive.

    The table holds the signed amount of every ledger row; a late row changes its own
    month's net and every later closing balance of that account.
    """
    entries = read_stream(spark, source, "customer_transactions", max_files_per_trigger).select(
        "customer_id", month_start(F.col("txn_date")).alias("month"), signed_amount().cast("long").alias("amount")
    )
    nets = append_new(entries, out, checkpoint).groupBy("customer_id", "month").agg(F.sum("amount").alias("net"))
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return nets.withColumn("closing_balance", F.sum("net").over(so_far))


def _closes_at(month: Column, allowance_days: int) -> Column:
    return F.date_add(F.add_months(month, 1), allowance_days).cast("timestamp_ntz")


def stream_monthly_active(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    allowance_days: int = 15,
    flush: bool = True,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Per calendar month, accounts with more than one deposit and exactly one purchase
    or one withdrawal, emitted once the month is closed.

    A month closes ``allowance_days`` after its end (00:00 on the 16th of the next
    month by default): rows loaded later are dropped on arrival, so a closed month never
    changes.  The clock is the latest load time seen.  With ``flush`` the end of the input
    closes the remaining months.
    """
    month = month_start(F.col("txn_date"))
    in_time = F.col("loaded_at") < _closes_at(month, allowance_days)
    arrived = read_stream(spark, source, "customer_transactions", max_files_per_trigger).select(
        "customer_id", month.alias("month"), F.when(in_time, F.col("txn_type")).alias("txn_type"), in_time.alias("in_time"), "loaded_at"
    )
    rows = append_new(arrived.where(F.col("in_time") | ~F.lit(flush)), out, checkpoint)  # late rows only move the clock
    counts = rows.where("in_time").groupBy("customer_id", "month").agg(
        *[F.count_if(F.col("txn_type") == kind).alias(kind) for kind in ("deposit", "purchase", "withdrawal")]
    )
    active = counts.where("deposit > 1 AND (purchase = 1 OR withdrawal = 1)").groupBy("month").agg(F.count(F.lit(1)).alias("customer_count"))
    if flush:
        return active
    clock = rows.agg(F.max("loaded_at")).first()[0]
    return active.where(_closes_at(F.col("month"), allowance_days) <= F.lit(clock).cast("timestamp_ntz"))


def stream_idle_alerts(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    idle_days: int = 60,
    allowance_days: int = 15,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Accounts without an entry for ``idle_days`` after their last one, one alert for each silence.

    Entries loaded ``allowance_days`` or more after their date are dropped on arrival.  An
    alert needs the whole period to have passed, by the latest date of the entries in time.
    """
    in_time = F.col("loaded_at") < F.date_add("txn_date", allowance_days).cast("timestamp_ntz")
    entries = read_stream(spark, source, "customer_transactions", max_files_per_trigger).where(in_time)
    active = append_new(entries.select("customer_id", "txn_date"), out, checkpoint).distinct()
    latest = F.lit(active.agg(F.max("txn_date")).first()[0]).cast("date")
    following = F.lead("txn_date").over(Window.partitionBy("customer_id").orderBy("txn_date"))
    silent = active.select("customer_id", F.col("txn_date").alias("last_txn_date"), F.date_add("txn_date", idle_days).alias("alert_date"), following.alias("following"))
    return silent.where((F.col("alert_date") <= latest) & (F.col("following").isNull() | (F.col("following") > F.col("alert_date")))).drop("following")


def churn_events(events: DataFrame) -> DataFrame:
    """Churn events with the plan left: the last known non-churn plan dated strictly
    before the churn, by date then plan id.  ``events`` are distinct dated events of
    known plans with an ``is_churn`` flag."""
    day = F.unix_date("start_date")
    before = Window.partitionBy("customer_id").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(~F.col("is_churn"), F.struct("start_date", "plan_id"))).over(before)
    marked = events.withColumn("_left", last)
    return (
        marked.where(F.col("is_churn"))
        .select("customer_id", F.col("start_date").alias("churn_date"), F.col("_left.plan_id").alias("left_plan_id"))
        .distinct()
    )


def stream_churn_events(
    spark: SparkSession,
    source: str,
    plans: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Churn events, each with the plan the subscriber left, revised as late rows arrive.

    The table holds the dated plan changes of known plans.
    """
    changes = read_stream(spark, source, "subscriptions", max_files_per_trigger).where(F.col("start_date").isNotNull())
    known = plans.select("plan_id", (F.col("plan_name") == "churn").alias("is_churn"))
    dated = changes.join(known, "plan_id").select("customer_id", "start_date", "plan_id", "is_churn")
    return churn_events(append_new(dated, out, checkpoint).distinct())


def stream_current_plans(
    spark: SparkSession,
    source: str,
    plans: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Each subscriber's current plan, kept up to date as plan changes arrive.

    Only changes to a known plan with a start date apply.  The last one by start date, then
    plan id, counts, so an older late row changes nothing and batch boundaries do not matter.
    """
    changes = read_stream(spark, source, "subscriptions", max_files_per_trigger).where(F.col("start_date").isNotNull())
    applied = changes.join(plans.select("plan_id", "plan_name"), "plan_id").select("customer_id", "start_date", "plan_id", "plan_name")
    last = append_new(applied, out, checkpoint).groupBy("customer_id").agg(F.max(F.struct("start_date", "plan_id", "plan_name")).alias("last"))
    return last.select("customer_id", "last.plan_id", "last.plan_name", "last.start_date")


# What each incremental job holds once every row has been processed, stated over the
# whole table as one query.

STREAM_POINTS_SQL = """
SELECT p.customer_id,
       CAST(SUM(CASE WHEN p.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS BIGINT) AS points
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""

STREAM_CLOSING_BALANCE_SQL = """
WITH m AS (
  SELECT customer_id, CAST(DATE_TRUNC('month', txn_date) AS DATE) AS month,
         CAST(SUM(CASE WHEN txn_type = 'deposit' THEN COALESCE(txn_amount, 0)
                       WHEN txn_type IN ('purchase', 'withdrawal') THEN -COALESCE(txn_amount, 0)
                       ELSE 0 END) AS BIGINT) AS net
  FROM customer_transactions GROUP BY ALL
)
SELECT customer_id, month, net,
       CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY month) AS BIGINT) AS closing_balance
FROM m
"""

STREAM_MONTHLY_ACTIVE_SQL = """
WITH t AS (
  SELECT *, CAST(DATE_TRUNC('month', txn_date) AS DATE) AS month FROM customer_transactions
), c AS (
  SELECT customer_id, month,
         COUNT(*) FILTER (WHERE txn_type = 'deposit') AS dep,
         COUNT(*) FILTER (WHERE txn_type = 'purchase') AS pur,
         COUNT(*) FILTER (WHERE txn_type = 'withdrawal') AS wd
  FROM t WHERE loaded_at < CAST(month + INTERVAL 1 MONTH + INTERVAL 15 DAY AS TIMESTAMP)
  GROUP BY ALL
)
SELECT month, COUNT(*) AS customer_count FROM c WHERE dep > 1 AND (pur = 1 OR wd = 1) GROUP BY month
"""

STREAM_CHURN_EVENTS_SQL = """
WITH k AS (
  SELECT DISTINCT s.customer_id, s.start_date, s.plan_id, p.plan_name = 'churn' AS is_churn
  FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id WHERE s.start_date IS NOT NULL
)
SELECT c.customer_id, c.start_date AS churn_date,
       (SELECT ARG_MAX(o.plan_id, (o.start_date, o.plan_id)) FROM k o
        WHERE o.customer_id = c.customer_id AND NOT o.is_churn AND o.start_date < c.start_date) AS left_plan_id
FROM (SELECT DISTINCT customer_id, start_date FROM k WHERE is_churn) c
"""

CURRENT_PLAN_SQL = """
SELECT s.customer_id,
       ARG_MAX(s.plan_id, (s.start_date, s.plan_id)) AS plan_id,
       ARG_MAX(p.plan_name, (s.start_date, s.plan_id)) AS plan_name,
       MAX(s.start_date) AS start_date
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.start_date IS NOT NULL
GROUP BY s.customer_id
"""
