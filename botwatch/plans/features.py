"""Per-edit features and simple label reports over ``wiki_edits``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions import (comment_keywords, edit_size as size_expr, formatted_time as time_expr,
                                offline_bot, online_bot, signature, standin_score)
from botwatch.operators.cascade import batch_start
from botwatch.operators.intervals import title_interval as interval_op
from botwatch.operators.metrics import label_counts, percent
from botwatch.operators.ranking import running_totals
from botwatch.plans.common import keyword_flags
from botwatch.sources.tables import flatten_edits, known_bots, read_table, read_valid_edits


def valid_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Edits carrying a bot flag and an event time, with the length struct flattened."""
    return read_valid_edits(spark, folder)


VALID_EDITS_SQL = """
SELECT seq, title, username, is_bot, epoch_s, comment,
       "length"."old" AS length_old, "length"."new" AS length_new
FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL
"""


def edit_size(spark: SparkSession, folder: str) -> DataFrame:
    """Signed page-length change of every delivered edit (null unless both lengths are known)."""
    e = flatten_edits(read_table(spark, folder, "wiki_edits"))
    return e.select("seq", size_expr().cast("bigint").alias("edit_size"))


EDIT_SIZE_SQL = """
SELECT seq, CAST("length"."new" - "length"."old" AS BIGINT) AS edit_size FROM wiki_edits
"""


def formatted_time(spark: SparkSession, folder: str) -> DataFrame:
    """UTC date-time text of every edit's epoch seconds, independent of the session zone."""
    e = read_table(spark, folder, "wiki_edits")
    return e.select("seq", time_expr("epoch_s").alias("formatted_time"))


FORMATTED_TIME_SQL = """
SELECT seq, strftime(make_timestamp(CAST(floor(epoch_s) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')
       AS formatted_time
FROM wiki_edits
"""


def comment_keywords_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bot-related keywords of every edit comment, or ``generic_edit``."""
    e = read_table(spark, folder, "wiki_edits")
    return e.select("seq", comment_keywords("comment").alias("keywords"))


KEYWORDS_SQL_EXPR = """coalesce(nullif(concat_ws(' ',
    CASE WHEN contains(lower(comment), 'revert') THEN 'revert' END,
    CASE WHEN contains(lower(comment), 'undo') THEN 'undo' END,
    CASE WHEN contains(lower(comment), 'fix') THEN 'fix' END,
    CASE WHEN contains(lower(comment), 'auto') THEN 'auto' END,
    CASE WHEN contains(lower(comment), 'bot') THEN 'bot' END,
    CASE WHEN contains(lower(comment), 'updated') THEN 'updated' END,
    CASE WHEN contains(lower(comment), 'added') THEN 'added' END), ''), 'generic_edit')"""

COMMENT_KEYWORDS_SQL = f"SELECT seq, {KEYWORDS_SQL_EXPR} AS keywords FROM wiki_edits"

STANDIN_SCORE_SQL_EXPR = """CASE WHEN contains(lower(coalesce(comment, '')), 'bot') THEN 0.9
    WHEN contains(lower(coalesce(comment, '')), 'auto') OR contains(lower(coalesce(comment, '')), 'updated') THEN 0.5
    WHEN contains(lower(coalesce(comment, '')), 'fix') THEN 0.2 ELSE 0.05 END"""


def title_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the previous valid edit of the same title, in arrival (seq) order."""
    return interval_op(read_valid_edits(spark, folder)).select("seq", "title", "time_interval")


TITLE_INTERVAL_SQL = """
SELECT seq, title, epoch_s - lag(epoch_s) OVER (PARTITION BY title ORDER BY seq) AS time_interval
FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL
"""


def edit_signature(spark: SparkSession, folder: str) -> DataFrame:
    """User-free SHA-256 signature of each valid edit's interval, keywords, title and size."""
    e = interval_op(read_valid_edits(spark, folder))
    return e.select("seq", signature("time_interval", comment_keywords("comment"), "title",
                                     size_expr()).alias("signature"))


EDIT_SIGNATURE_SQL = f"""
WITH v AS (
  SELECT seq, title, comment, "length"."new" - "length"."old" AS sz,
         epoch_s - lag(epoch_s) OVER (PARTITION BY title ORDER BY seq) AS ti
  FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL)
SELECT seq, sha256(concat_ws('|', coalesce(CAST(CAST(ti AS DECIMAL(38,1)) AS VARCHAR), ''),
                             {KEYWORDS_SQL_EXPR}, coalesce(title, ''),
                             coalesce(CAST(sz AS VARCHAR), ''))) AS signature
FROM v
"""


def edit_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten model inputs per valid edit: interval, size (0 when unknown) and eight keyword flags."""
    e = keyword_flags(interval_op(read_valid_edits(spark, folder)))
    return e.select("seq", "time_interval",
                    F.coalesce(size_expr().cast("double"), F.lit(0.0)).alias("edit_size"),
                    "revert", "undo", "fix", "auto", "bot", "updated", "added", "generic_edit")


EDIT_FEATURES_SQL = """
WITH v AS (
  SELECT seq, lower(coalesce(comment, '')) AS c, coalesce(CAST("length"."new" - "length"."old" AS DOUBLE), 0.0) AS edit_size,
         epoch_s - lag(epoch_s) OVER (PARTITION BY title ORDER BY seq) AS time_interval
  FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL)
SELECT seq, time_interval, edit_size,
  CAST(contains(c, 'revert') AS INT) AS revert, CAST(contains(c, 'undo') AS INT) AS undo,
  CAST(contains(c, 'fix') AS INT) AS fix, CAST(contains(c, 'auto') AS INT) AS auto,
  CAST(contains(c, 'bot') AS INT) AS bot, CAST(contains(c, 'updated') AS INT) AS updated,
  CAST(contains(c, 'added') AS INT) AS added,
  CAST(NOT (contains(c, 'revert') OR contains(c, 'undo') OR contains(c, 'fix') OR contains(c, 'auto')
            OR contains(c, 'bot') OR contains(c, 'updated') OR contains(c, 'added')) AS INT) AS generic_edit
FROM v
"""


def threshold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in bot score of each valid edit with the offline (>= 0.5) and online (> 0.2) classes."""
    e = read_valid_edits(spark, folder).withColumn("score", standin_score("comment"))
    return e.select("seq", "score", offline_bot("score").alias("offline_bot"),
                    online_bot("score").alias("online_bot"))


THRESHOLD_PREDICTIONS_SQL = f"""
WITH v AS (SELECT seq, {STANDIN_SCORE_SQL_EXPR} AS score
           FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL)
SELECT seq, score, score >= 0.5 AS offline_bot, score > 0.2 AS online_bot FROM v
"""


def distinct_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with at least one bot-labelled valid edit."""
    return known_bots(read_valid_edits(spark, folder))


DISTINCT_BOTS_SQL = """
SELECT DISTINCT username FROM wiki_edits
WHERE is_bot AND epoch_s IS NOT NULL AND username IS NOT NULL
"""


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Valid edits by label, with each class's share in percent (not rounded)."""
    c = read_valid_edits(spark, folder).agg(*label_counts("is_bot"))
    return c.select("total", F.col("bots").alias("bot_edits"), F.col("humans").alias("human_edits"),
                    percent(F.col("bots"), F.col("total")).alias("bot_pct"),
                    percent(F.col("humans"), F.col("total")).alias("human_pct"))


CLASS_DISTRIBUTION_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE is_bot) AS bot_edits,
       count(*) FILTER (WHERE NOT is_bot) AS human_edits,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_bot) / count(*) END AS bot_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE NOT is_bot) / count(*) END AS human_pct
FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL
"""


def batch_counts(spark: SparkSession, folder: str, seconds: int = 5) -> DataFrame:
    """Per 5-second arrival batch: edits, bots and humans, with running totals."""
    e = read_valid_edits(spark, folder, ["received_at"])
    per = (e.groupBy(batch_start(F.col("received_at"), seconds).alias("batch_start"))
           .agg(*label_counts("is_bot")))
    day = F.floor(F.unix_seconds("batch_start") / F.lit(86400))
    out = running_totals(per, "batch_start", ["total", "bots", "humans"], coarse=day)
    return out.select("batch_start", "total", "bots", "humans", "cum_total", "cum_bots", "cum_humans")


BATCH_COUNTS_SQL = """
WITH b AS (
  SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 5000000) * 5000000 AS BIGINT)) AS batch_start,
         count(*) AS total, count(*) FILTER (WHERE is_bot) AS bots, count(*) FILTER (WHERE NOT is_bot) AS humans
  FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL GROUP BY 1)
SELECT batch_start, total, bots, humans,
       CAST(sum(total) OVER (ORDER BY batch_start) AS BIGINT) AS cum_total,
       CAST(sum(bots) OVER (ORDER BY batch_start) AS BIGINT) AS cum_bots,
       CAST(sum(humans) OVER (ORDER BY batch_start) AS BIGINT) AS cum_humans
FROM b
"""
