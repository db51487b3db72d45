"""Held-out evaluation of the detectors on the chronological split of valid edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions import offline_bot, online_bot
from botwatch.operators.bloom import artifact_row, bloom_shape, build_words, probe
from botwatch.operators.metrics import classification_report, confusion_counts
from botwatch.operators.splits import chronological_split, stratified_split as stratified_op
from botwatch.plans.common import split_edits
from botwatch.plans.features import STANDIN_SCORE_SQL_EXPR
from botwatch.plans.filters import DEFAULT_FP_RATE, signed_edits
from botwatch.session import materialize, work_dir
from botwatch.sources.artifacts import read_artifact, write_artifact
from botwatch.sources.tables import read_table, read_valid_edits

METRIC_COLUMNS = ["tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1"]


def chronological_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid edit's split by event time: first 80% train, next 10% validation, last 10% test."""
    e = read_valid_edits(spark, folder).select("seq", "epoch_s")
    return chronological_split(e).select("seq", "split")


SPLIT_SQL_CTE = """
v AS (SELECT *, row_number() OVER (ORDER BY epoch_s, seq) - 1 AS rk, count(*) OVER () AS n
      FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL),
s AS (SELECT *, CASE WHEN rk < floor(0.8 * n) THEN 'train'
                     WHEN rk < floor(0.9 * n) THEN 'validation' ELSE 'test' END AS split FROM v)"""

CHRONOLOGICAL_SPLIT_SQL = f"WITH {SPLIT_SQL_CTE} SELECT seq, split FROM s"


def stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded 90/10 split of the training log keeping the bot and human shares."""
    log = read_table(spark, folder, "edit_log")
    return stratified_op(log, "bot_ground_truth", "log_row", seed).select("log_row", "split")


def _test_edits(spark: SparkSession, folder: str) -> DataFrame:
    return split_edits(spark, folder, only="test")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """tp, fp, tn, fn of the offline rule (stand-in score >= 0.5) on the test edits."""
    return _test_edits(spark, folder).agg(*confusion_counts(offline_bot("score"), F.col("is_bot")))


CONFUSION_MATRIX_SQL = f"""
WITH {SPLIT_SQL_CTE},
t AS (SELECT is_bot, ({STANDIN_SCORE_SQL_EXPR}) >= 0.5 AS pred FROM s WHERE split = 'test')
SELECT count(*) FILTER (WHERE pred AND is_bot) AS tp, count(*) FILTER (WHERE pred AND NOT is_bot) AS fp,
       count(*) FILTER (WHERE NOT pred AND NOT is_bot) AS tn, count(*) FILTER (WHERE NOT pred AND is_bot) AS fn
FROM t
"""


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the offline rule on the test edits."""
    r = classification_report(_test_edits(spark, folder), offline_bot("score"), F.col("is_bot"))
    return r.select("accuracy", "precision", "recall", "f1")


METRICS_FROM_COUNTS_SQL = """
SELECT tp, fp, tn, fn,
  coalesce(CAST(tp + tn AS DOUBLE) / nullif(tp + fp + tn + fn, 0), 0) AS accuracy,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS precision,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS recall,
  coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c"""

CLASSIFICATION_METRICS_SQL = (f"WITH c AS ({CONFUSION_MATRIX_SQL}), r AS ({METRICS_FROM_COUNTS_SQL}) "
                              "SELECT accuracy, precision, recall, f1 FROM r")


def online_threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test-edit metrics when the online rule (score strictly above 0.2) decides bots."""
    r = classification_report(_test_edits(spark, folder), online_bot("score"), F.col("is_bot"))
    return r.select(*METRIC_COLUMNS)


ONLINE_THRESHOLD_METRICS_SQL = f"""
WITH {SPLIT_SQL_CTE},
t AS (SELECT is_bot, ({STANDIN_SCORE_SQL_EXPR}) > 0.2 AS pred FROM s WHERE split = 'test'),
c AS (SELECT count(*) FILTER (WHERE pred AND is_bot) AS tp, count(*) FILTER (WHERE pred AND NOT is_bot) AS fp,
       count(*) FILTER (WHERE NOT pred AND NOT is_bot) AS tn, count(*) FILTER (WHERE NOT pred AND is_bot) AS fn
      FROM t)
{METRICS_FROM_COUNTS_SQL}
"""


def confirmed_bot_names(edits: DataFrame) -> DataFrame:
    """Distinct non-null names of test edits labelled bot and predicted bot (offline rule).

    Label, prediction and name come from the same row. Such a name always has a
    bot-labelled valid edit, so it is a known bot.
    """
    return (edits.filter((F.col("split") == "test") & F.col("is_bot") & offline_bot("score")
                         & F.col("username").isNotNull())
            .select("username").distinct())


def confirmed_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out bot accounts that the detector also called bots; they seed the serving filter."""
    return confirmed_bot_names(_test_edits(spark, folder))


CONFIRMED_BOTS_SQL = f"""
WITH {SPLIT_SQL_CTE}
SELECT DISTINCT username FROM s
WHERE split = 'test' AND is_bot AND ({STANDIN_SCORE_SQL_EXPR}) >= 0.5 AND username IS NOT NULL
"""


def seed_serving_filter(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE,
                        path: str | None = None) -> DataFrame:
    """Filter of the confirmed bots, saved as an artifact and returned as read back."""
    names = materialize(confirmed_bot_names(_test_edits(spark, folder)))
    n = int(names.count())
    shape = bloom_shape(n, p)
    art = artifact_row(spark, build_words(names, "username", shape), shape, p, n)
    target = path or work_dir(spark, "serving-filter")
    write_artifact(art, target)
    return read_artifact(spark, target)


def train_bot_filter(edits: DataFrame, key_col: str = "username", p: float = DEFAULT_FP_RATE):
    """(n, shape, words) of a filter of the distinct non-null keys of train bot edits."""
    keys = materialize(edits.filter((F.col("split") == "train") & F.col("is_bot") & F.col(key_col).isNotNull())
                       .select(key_col).distinct())
    n = int(keys.count())
    shape = bloom_shape(n, p)
    return n, shape, build_words(keys, key_col, shape)


def _holdout_report(test: DataFrame, n: int, shape, pred_col: str = "hit") -> DataFrame:
    r = classification_report(test, F.col(pred_col), F.col("is_bot"))
    return r.select(F.lit(max(n, 1)).cast("bigint").alias("n"), F.lit(shape.m).cast("bigint").alias("m"),
                    F.lit(shape.k).cast("int").alias("k"), *METRIC_COLUMNS)


def holdout_filter_evaluation(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """How well a filter of the bots seen in the first 80% of edits detects bot edits in the last 10%."""
    n, shape, words = train_bot_filter(split_edits(spark, folder, only="train"), "username", p)
    test = probe(_test_edits(spark, folder), "username", words, shape)
    return _holdout_report(test, n, shape)


def signature_filter_evaluation(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """A filter keyed on edit signatures of train bot edits, probed with the test edits' signatures."""
    e = materialize(chronological_split(signed_edits(spark, folder)).select("seq", "signature", "is_bot", "split"))
    n, shape, words = train_bot_filter(e, "signature", p)
    test = probe(e.filter(F.col("split") == "test"), "signature", words, shape)
    return _holdout_report(test, n, shape)


def compare_detectors(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """The train-bot account filter and the score rule side by side on the same test edits."""
    _, shape, words = train_bot_filter(split_edits(spark, folder, only="train"), "username", p)
    test = probe(_test_edits(spark, folder), "username", words, shape)
    both = test.select("is_bot", F.col("hit").alias("filter"), offline_bot("score").alias("model"))
    long = both.unpivot("is_bot", ["filter", "model"], "detector", "pred")
    return classification_report(long, F.col("pred"), F.col("is_bot"), ("detector",)).select(
        "detector", *METRIC_COLUMNS)
