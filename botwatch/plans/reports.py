"""Reports on how the feed delivers edits and on what the filters do to accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.operators.bloom import false_positive_probability
from botwatch.operators.cascade import BLOCKED, BOT, batch_start
from botwatch.operators.intervals import title_interval
from botwatch.plans.filters import DEFAULT_FILTER_ID
from botwatch.plans.serving import account_cascade, expand_copies
from botwatch.sources.tables import read_table, read_valid_edits

LATE_SECONDS = 60


def resent_change_report(spark: SparkSession, folder: str, seconds: int = 5) -> DataFrame:
    """Changes delivered more than once, per wiki and arrival batch with at least one such delivery.

    A delivery is a distinct ``seq``; it is re-sent if the same change came before, however long ago.
    """
    start = batch_start(F.col("received_at"), seconds).alias("batch_start")
    deliveries = read_table(spark, folder, "wiki_edits").select("seq", "rc_id", "wiki", start).distinct()
    firsts = (deliveries.groupBy(F.col("rc_id").alias("change")).agg(F.min("seq").alias("first_seq"), F.count("*").alias("times"))
              .filter("times > 1"))
    resent = F.col("seq") > F.col("first_seq")
    return (deliveries.join(firsts, F.col("rc_id") == F.col("change"), "left").groupBy("wiki", "batch_start")
            .agg(F.count("*").alias("deliveries"), F.count_if(resent).alias("resent_deliveries"),
                 F.count_distinct(F.when(resent, F.col("rc_id"))).alias("resent_changes"))
            .filter("resent_deliveries > 0"))


RESENT_CHANGE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT seq, rc_id, wiki, make_timestamp(epoch_us(received_at) // 5000000 * 5000000) AS batch_start
           FROM wiki_edits),
r AS (SELECT *, seq > min(seq) OVER (PARTITION BY rc_id) AS resent FROM d)
SELECT wiki, batch_start, count(*) AS deliveries, count(*) FILTER (WHERE resent) AS resent_deliveries,
       count(DISTINCT rc_id) FILTER (WHERE resent) AS resent_changes
FROM r GROUP BY wiki, batch_start HAVING count(*) FILTER (WHERE resent) > 0
"""


def late_edit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per wiki and UTC day of arrival: edits that came over a minute late, and those with a negative title interval."""
    micros = F.unix_micros("received_at")
    lag = micros / 1e6 - F.col("epoch_s")
    late = F.col("lag") > LATE_SECONDS
    edits = title_interval(read_valid_edits(spark, folder, ["wiki", "received_at"]).select("seq", "wiki", "title", "received_at", "epoch_s"))
    return (edits.select("wiki", F.date_from_unix_date(F.floor(micros / 86_400_000_000).cast("int")).alias("day"), lag.alias("lag"), "time_interval")
            .groupBy("wiki", "day")
            .agg(F.count("*").alias("edits"), F.count_if(late).alias("late_edits"), F.max(F.when(late, F.col("lag"))).alias("max_lag_s"),
                 F.count_if(late & (F.col("time_interval") < 0)).alias("late_negative")))


LATE_EDIT_REPORT_SQL = """
WITH v AS (SELECT wiki, CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS day, epoch_us(received_at) / 1e6 - epoch_s AS lag_s,
                  epoch_s - lag(epoch_s) OVER (PARTITION BY title ORDER BY seq) AS time_interval
           FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL)
SELECT wiki, day, count(*) AS edits, count(*) FILTER (WHERE lag_s > 60) AS late_edits,
       max(lag_s) FILTER (WHERE lag_s > 60) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > 60 AND time_interval < 0) AS late_negative
FROM v GROUP BY wiki, day
"""


def filter_capacity_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For each saved filter, the inserts at which it passes its target false-positive rate, and the days until then.

    The formula is solved for the insert count; its whole neighbours are then tried, since rounding may be off
    by one. A target of 1 or more is never passed, so ``capacity`` is null.
    """
    edits = read_valid_edits(spark, folder, ["received_at"])
    days = (F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))) / 86_400_000_000
    bots = F.count_distinct(F.when(F.col("is_bot"), F.col("username")))
    rate = edits.agg(F.try_divide(bots.cast("double"), days).alias("rate")).scalar()
    m, k, target = F.col("size"), F.col("hash_count"), F.col("fp_rate")
    near = F.coalesce(F.log1p(-F.pow(target, 1 / k)) / (k * F.log1p(-1 / m)), F.lit(0.0)).cast("bigint")
    tried = F.sequence(F.greatest(near - 2, F.lit(0)), near + 3)
    passed = F.filter(tried, lambda n: false_positive_probability(m, k, n) > target)
    plan = read_table(spark, folder, "bot_filters").select(
        "filter_id", F.try_element_at(passed, F.lit(1)).alias("capacity"), F.col("inserted").cast("bigint").alias("inserted"),
        rate.alias("bots_per_day"))
    left = F.when(F.col("inserted").isNotNull() & F.col("capacity").isNotNull(), F.greatest(F.col("capacity") - F.col("inserted"), F.lit(0)))
    return plan.withColumn("days_left", F.try_divide(left.cast("double"), F.col("bots_per_day")))


def locked_out_accounts(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID) -> DataFrame:
    """Accounts without any bot-labelled edit that the serving cascade blocks, since when, and why.

    The cause is ``score`` if one of the account's own edits was taken for a bot's, and ``filter`` if the saved
    filter or other accounts had set all its bits.
    """
    decided, _, _, _ = account_cascade(spark, folder, filter_id, carry=("is_bot",))
    rows = expand_copies(decided, ["seq", "username", "is_bot"])
    blocked = F.col("decision") == BLOCKED
    return (rows.groupBy(F.coalesce("username", F.lit("")).alias("username"))
            .agg(F.count("*").alias("edits"), F.count_if(blocked).alias("blocked"), F.min(F.when(blocked, F.col("seq"))).alias("first_blocked_seq"),
                 F.when(F.bool_or(F.col("decision") == BOT), "score").otherwise("filter").alias("cause"), F.bool_or("is_bot").alias("flagged"))
            .filter("blocked > 0 AND NOT flagged").drop("flagged"))
