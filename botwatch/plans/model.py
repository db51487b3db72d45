"""Classifier jobs: keyword vectors, training, log-loss, scoring, save/load and comparisons."""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions import comment_keywords, offline_bot
from botwatch.models.classifier import (BoostingParams, bot_probability, bot_probability_by_features, counted, fit_classifier,
                                        load_model, log_loss, rounds_used, save_model, token_column, train_vocabulary)
from botwatch.operators.bloom import bloom_shape, build_words, probe
from botwatch.operators.metrics import classification_report, confusion_counts, with_scores
from botwatch.operators.splits import chronological_split
from botwatch.plans.common import scored_edits, split_edits
from botwatch.plans.evaluation import METRIC_COLUMNS, train_bot_filter
from botwatch.plans.filters import DEFAULT_FP_RATE
from botwatch.session import materialize, stored, work_dir
from botwatch.sources.logs import NUMBERED_LOG_SCHEMA, read_log, write_log
from botwatch.sources.tables import read_table

log = logging.getLogger(__name__)

#: Days of a backtest whose classifiers are trained at the same time.
DAYS_AT_ONCE = 4


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Valid edits with interval, keywords, size, the 0/1 label and the chronological split."""
    e = split_edits(spark, folder, interval=True).withColumn("label", F.col("is_bot").cast("int"))
    return stored(e.select("seq", "username", "is_bot", "label", "split", "time_interval", "edit_size", "keywords"), "model-edits")


def keyword_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid edit's keywords as 0/1 counts over the alphabetical vocabulary of the train split."""
    e = split_edits(spark, folder).withColumn("tokens", token_column("keywords"))
    vocab = train_vocabulary(e.filter(F.col("split") == "train"))
    v = F.array(*[F.lit(t) for t in vocab]) if vocab else F.array().cast("array<string>")
    counts = F.transform(v, lambda t: F.array_contains("tokens", t).cast("int"))
    return e.select("seq", "split", v.alias("vocabulary"), counts.alias("counts"))


def trained(spark: SparkSession, folder: str, params: BoostingParams = BoostingParams(),
            path: str | None = None, model_path: str | None = None):
    """(edits frame, fitted pipeline, saved path): fit on the train split and save with its features.

    With ``model_path``, the pipeline saved there is loaded instead of fitting a new one.
    """
    e = model_frame(spark, folder)
    if model_path is not None:
        return e, load_model(model_path), model_path
    train = e.filter(F.col("split") == "train")
    model = fit_classifier(train, train_vocabulary(train), params)
    target = path or work_dir(spark, "bot-classifier")
    save_model(model, target)
    return e, model, target


def train_classifier(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Train on the train split, save the model, and report each test edit's bot probability."""
    e, model, _ = trained(spark, folder, path=path)
    test = e.filter(F.col("split") == "test")
    return bot_probability_by_features(model, test, "probability").select("seq", "probability")


def validation_logloss(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Log-loss of the trained classifier on the train and validation splits."""
    kinds, trees = fitted_and_counted(spark, folder, model_path)
    s = bot_probability(PipelineModel(stages=[trees]), kinds, "q")
    return s.groupBy("split").agg(log_loss(F.col("label"), F.col("q"), F.col("weight")).alias("logloss"))


def fitted_and_counted(spark: SparkSession, folder: str, model_path: str | None = None):
    """(train and validation edits counted by features, split and label; the trees of the trained classifier)."""
    e, model, _ = trained(spark, folder, model_path=model_path)
    features, trees = PipelineModel(stages=model.stages[:-1]), model.stages[-1]
    return counted(features, e.filter(F.col("split").isin("train", "validation")), "split", "label"), trees


def score_edits(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Bot probability of every valid edit from the classifier trained on the train split."""
    e, model, _ = trained(spark, folder, model_path=model_path)
    return bot_probability_by_features(model, e, "probability").select("seq", "probability")


def unflagged_bot_accounts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Accounts that never carry the bot flag, with how bot-like the trained classifier finds their edits."""
    edits, model, _ = trained(spark, folder, model_path=model_path)
    scored = bot_probability_by_features(model, edits.filter("username IS NOT NULL"), "probability")
    accounts = scored.groupBy("username").agg(
        F.count("*").alias("edits"), F.count_if(offline_bot("probability")).alias("bot_like_edits"),
        F.avg("probability").alias("mean_probability"), F.bool_or("is_bot").alias("flagged"))
    return accounts.filter("NOT flagged").drop("flagged").withColumn("suspected", offline_bot("mean_probability"))


def model_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Score test edits with the fitted model and with a copy loaded in a new session."""
    e, model, target = trained(spark, folder, path=path)
    test = e.filter(F.col("split") == "test")
    before = bot_probability_by_features(model, test, "score_before")
    loaded = load_model(target, spark.newSession())
    after = bot_probability_by_features(loaded, before, "score_after")
    return after.select("seq", "score_before", "score_after")


def train_with_early_stopping(spark: SparkSession, folder: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Boost at most 100 rounds, stopping when validation log-loss stops improving."""
    e = model_frame(spark, folder).withColumn("is_validation", F.col("split") == "validation")
    fit_rows = e.filter(F.col("split").isin("train", "validation"))
    vocab = train_vocabulary(e.filter(F.col("split") == "train"))
    model = fit_classifier(fit_rows, vocab, params, validation_col="is_validation")
    s = bot_probability_by_features(model, e.filter(F.col("split").isin("validation", "test")), "q")
    n = rounds_used(model)
    return s.agg(
        F.lit(n).cast("int").alias("rounds_used"),
        log_loss(F.when(F.col("split") == "validation", F.col("label")),
                 F.when(F.col("split") == "validation", F.col("q"))).alias("validation_logloss"),
        F.avg(F.when(F.col("split") == "test",
                     (offline_bot("q") == F.col("is_bot")).cast("double"))).alias("test_accuracy"))


def compare_model_and_filter(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE,
                             model_path: str | None = None) -> DataFrame:
    """The trained classifier and the train-bot account filter on the same test edits."""
    e, model, _ = trained(spark, folder, model_path=model_path)
    _, shape, words = train_bot_filter(e, "username", p)
    scored = probe(bot_probability_by_features(model, e.filter(F.col("split") == "test"), "q"), "username", words, shape)
    both = scored.select("is_bot", F.col("hit").alias("filter"), offline_bot("q").alias("model"))
    long = both.unpivot("is_bot", ["filter", "model"], "detector", "pred")
    return classification_report(long, F.col("pred"), F.col("is_bot"), ("detector",)).select(
        "detector", *METRIC_COLUMNS)


def daily_retrain_backtest(spark: SparkSession, folder: str, params: BoostingParams = BoostingParams(),
                           p: float = DEFAULT_FP_RATE, days_at_once: int = DAYS_AT_ONCE) -> DataFrame:
    """What daily retraining would have caught: each day's edits judged by a classifier and an account filter of earlier days.

    Each account's first day with a bot-labelled edit says from when on it is in the filter. Days are worked on side by
    side, since the boosting rounds of one day leave most of a cluster idle; only their few counts reach the driver.
    """
    edits = scored_edits(spark, folder, interval=True).withColumn("label", F.col("is_bot").cast("int")).withColumn(
        "day", F.date_from_unix_date(F.floor(F.col("epoch_s") / 86400).cast("int")))
    edits = materialize(edits.select("username", "is_bot", "label", "day", "time_interval", "edit_size", "keywords"))
    bots = materialize(edits.filter(F.col("is_bot") & F.col("username").isNotNull()).groupBy("username").agg(F.min("day").alias("since")))
    sizes = edits.groupBy("day").agg(F.count("*").alias("edits")).orderBy("day").collect()

    def judge(i: int) -> list[tuple]:
        day = sizes[i].day
        train, known = edits.filter(F.col("day") < F.lit(day)), bots.filter(F.col("since") < F.lit(day))
        shape = bloom_shape(known.count(), p)
        test = probe(edits.filter(F.col("day") == F.lit(day)), "username", build_words(known, "username", shape), shape)
        scored = bot_probability(fit_classifier(train, train_vocabulary(train), params), test, "q")
        both = scored.select("is_bot", offline_bot("q").alias("model"), F.col("hit").alias("filter"))
        counts = both.unpivot("is_bot", ["model", "filter"], "detector", "pred").groupBy("detector").agg(
            *confusion_counts("pred", "is_bot")).collect()
        return [(day, r.detector, sum(s.edits for s in sizes[:i]), r.tp, r.fp, r.tn, r.fn) for r in counts]

    with ThreadPoolExecutor(days_at_once) as pool:
        rows = [row for found in pool.map(judge, range(1, len(sizes))) for row in found]
    return with_scores(spark.createDataFrame(rows, "day date, detector string, train_edits long, tp long, fp long, tn long, fn long"))


def train_bot_classifier(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Train from the CSV training log, report log-loss, save the model and return test metrics."""
    root = path or work_dir(spark, "training-run")
    write_log(read_table(spark, folder, "edit_log"), f"{root}/log", NUMBERED_LOG_SCHEMA)
    logged = read_log(spark, f"{root}/log", NUMBERED_LOG_SCHEMA)
    rows = logged.select(
        "log_row", "timestamp", "time_interval",
        F.coalesce(F.col("edit_size").cast("double"), F.lit(0.0)).alias("edit_size"),
        comment_keywords("comment").alias("keywords"),
        F.when(F.col("bot_ground_truth"), 1).otherwise(0).cast("int").alias("label"))
    e = chronological_split(rows, "timestamp", "log_row")
    train = e.filter(F.col("split") == "train")
    model = fit_classifier(train, train_vocabulary(train))
    save_model(model, f"{root}/model")
    s = bot_probability(model, e, "q")
    losses = {r["split"]: r["logloss"] for r in s.filter(F.col("split") != "test").groupBy("split")
              .agg(log_loss(F.col("label"), F.col("q")).alias("logloss")).collect()}
    log.info("training log-loss by split: %s", losses)
    spark.createDataFrame([(json.dumps(losses),)], "value string").coalesce(1).write.mode("errorifexists").text(
        f"{root}/logloss")
    test = s.filter(F.col("split") == "test")
    r = classification_report(test, offline_bot("q"), F.col("label") == 1)
    n_test = (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("bigint")
    return r.select(n_test.alias("n_test"), "accuracy", "precision", "recall", "f1")


def validation_logloss_curve(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Binary log-loss on the train and validation splits after every boosting round.

    MLlib reports its logistic loss per round as twice the binary log-loss of
    the model's probabilities, so the values are halved. The curve shows where
    more rounds stop helping on held-out edits.
    """
    kinds, trees = fitted_and_counted(spark, folder, model_path)
    rows = []
    for split in ("train", "validation"):
        for i, loss in enumerate(trees.evaluateEachIteration(kinds.filter(F.col("split") == split))):
            rows.append((i + 1, split, float(loss) / 2.0))
    return spark.createDataFrame(rows, "round int, split string, logloss double")
