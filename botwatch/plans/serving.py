"""The serving cascade over the archive: decisions, filter saturation and reports.

Edits are taken in arrival order against a saved filter of bot accounts; a
filter hit is blocked, the rest are scored and emitted, and accounts scored
above the online threshold join the filter. See ``operators.cascade`` for why
this needs one aggregate and k lookups rather than a sequential loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions import edit_size, formatted_time, standin_score
from botwatch.functions.score import ONLINE_THRESHOLD
from botwatch.operators.bloom import bloom_shape, false_positive_probability, set_bit_count
from botwatch.operators.cascade import BLOCKED, BOT, HUMAN, SEED_ORDER, batch_start, decide, expand_copies
from botwatch.operators.intervals import title_interval
from botwatch.operators.metrics import confusion_counts, one_row, percent
from botwatch.operators.ranking import running_totals
from botwatch.plans.filters import DEFAULT_FILTER_ID, DEFAULT_FP_RATE, saved_filter, with_signatures
from botwatch.session import materialize, work_dir
from botwatch.sources.logs import SCORED_LOG_SCHEMA, read_log, write_log
from botwatch.sources.tables import read_valid_edits


def _scored(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    return read_valid_edits(spark, folder, extra).withColumn("score", standin_score("comment"))


def account_cascade(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID,
                    carry: tuple = (), first_extra: tuple = (), threshold: float = ONLINE_THRESHOLD):
    """(decided arrivals, first-set bits, shape, saved row) of the account cascade on the archive."""
    shape, words, row = saved_filter(spark, folder, filter_id)
    e = _scored(spark, folder, [c for c in carry if c not in ("score",)])
    d, fs = decide(e, "username", "score", words, shape, threshold, carry, first_extra)
    return d, fs, shape, row


def adaptive_cascade(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID) -> DataFrame:
    """Every valid edit in arrival order: blocked by the filter, or emitted as bot or human."""
    d, _, _, _ = account_cascade(spark, folder, filter_id)
    return expand_copies(d, ["seq", "username", "score"])


def _batched(spark: SparkSession, folder: str, filter_id: int, seconds: int = 5):
    e = _scored(spark, folder, ["received_at"]).withColumn("batch_start", batch_start(F.col("received_at"), seconds))
    shape, words, row = saved_filter(spark, folder, filter_id)
    d, fs = decide(e, "username", "score", words, shape, ONLINE_THRESHOLD, ("batch_start", "is_bot"),
                   ("batch_start",))
    return d, fs, shape, row, words


def filter_saturation_report(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID,
                             seconds: int = 5) -> DataFrame:
    """Per arrival batch: emitted and blocked edits, inserts so far, fill ratio and expected FP rate."""
    d, fs, shape, row, words = _batched(spark, folder, filter_id, seconds)
    rows = expand_copies(d, ["seq", "batch_start"])
    per = rows.groupBy("batch_start").agg(
        F.count_if(F.col("decision") != BLOCKED).cast("bigint").alias("emitted"),
        F.count_if(F.col("decision") == BLOCKED).cast("bigint").alias("blocked"),
        F.count_if(F.col("decision") == BOT).cast("bigint").alias("added"))
    fresh = (fs.filter(F.col("first_seq") != F.lit(SEED_ORDER)).groupBy("batch_start")
             .agg(F.count(F.lit(1)).cast("bigint").alias("new_bits")))
    # One row per batch: written once so the two-level running sums below do not
    # recompute the cascade for each of their reads.
    per = materialize(per.join(fresh, "batch_start", "left").fillna(0, ["new_bits"]))
    day = F.floor(F.unix_seconds("batch_start") / F.lit(86400))
    cum = running_totals(per, "batch_start", ["added", "new_bits"], coarse=day)
    base = one_row((row, {"saved": F.coalesce(F.first("inserted"), F.lit(0)).cast("bigint")}),
                   (words, {"seed_bits": set_bit_count(words)})).collect()[0]
    m, k = F.lit(shape.m).cast("bigint"), F.lit(shape.k).cast("int")
    inserted = (F.lit(int(base["saved"] or 0)) + F.col("cum_added")).cast("bigint")
    set_bits = F.lit(int(base["seed_bits"] or 0)) + F.col("cum_new_bits")
    return cum.select("batch_start", "emitted", "blocked", inserted.alias("inserted"),
                      (set_bits / m.cast("double")).alias("fill_ratio"),
                      false_positive_probability(m, k, inserted).alias("fp_probability"))


def cascade_batch_metrics(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID,
                          seconds: int = 5) -> DataFrame:
    """Per arrival batch: the cascade's decisions ('blocked' or 'bot' predict bot) against the labels."""
    d, _, _, _, _ = _batched(spark, folder, filter_id, seconds)
    rows = expand_copies(d, ["seq", "batch_start", "is_bot"])
    pred = F.col("decision").isin(BLOCKED, BOT)
    return rows.groupBy("batch_start").agg(
        *confusion_counts(pred, F.col("is_bot")),
        F.count_if(F.col("decision") == BLOCKED).cast("bigint").alias("blocked"))


def serve_final_report(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID) -> DataFrame:
    """Closing report of a serving run: decisions with shares, and the filter's hits on bots and humans."""
    d, _, _, _ = account_cascade(spark, folder, filter_id, carry=("is_bot",))
    rows = expand_copies(d, ["seq", "is_bot"])
    dec, bot = F.col("decision"), F.col("is_bot")
    c = rows.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                 F.count_if(dec == BOT).cast("bigint").alias("bots"),
                 F.count_if(dec == HUMAN).cast("bigint").alias("humans"),
                 F.count_if(dec == BLOCKED).cast("bigint").alias("blocked"),
                 F.count_if((dec == BLOCKED) & bot).cast("bigint").alias("filter_tp"),
                 F.count_if((dec == BLOCKED) & ~bot).cast("bigint").alias("filter_fp"),
                 F.count_if(~bot).cast("bigint").alias("_human_edits"))
    return c.select("total", "bots", "humans", "blocked",
                    percent(F.col("bots"), F.col("total")).alias("bot_pct"),
                    percent(F.col("humans"), F.col("total")).alias("human_pct"),
                    "filter_tp", "filter_fp",
                    F.coalesce(F.try_divide(F.col("filter_fp").cast("double"), F.col("_human_edits").cast("double")),
                               F.lit(0.0)).alias("fp_rate"))


def signature_cascade(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """The cascade keyed on edit signatures, starting from an empty filter sized for the bot signatures."""
    e = with_signatures(_scored(spark, folder), rank_col="arrival_rank")
    # Sizing the filter and running the cascade both read the signed edits: window them once.
    e = materialize(e.select("seq", "signature", "score", "arrival_rank", "is_bot"))
    n = e.filter(F.col("is_bot")).select(F.unhex("signature")).distinct().count()
    shape = bloom_shape(n, p)
    d, _ = decide(e, "signature", "score", None, shape, ONLINE_THRESHOLD, tiebreak="arrival_rank")
    return expand_copies(d, ["seq", "signature"])


def write_scored_log(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID,
                     path: str | None = None) -> DataFrame:
    """Write every edit the cascade lets through, with score, interval, size and time, as a CSV log."""
    e = title_interval(read_valid_edits(spark, folder), rank_col="arrival_rank")
    carry = ("title", "epoch_s", "time_interval", "comment", "length_old", "length_new")
    e = e.withColumn("score", standin_score("comment"))
    shape, words, _ = saved_filter(spark, folder, filter_id)
    d, _ = decide(e, "username", "score", words, shape, ONLINE_THRESHOLD, carry, tiebreak="arrival_rank")
    rows = expand_copies(d, ["seq", "username", "score", *carry]).filter(F.col("decision") != BLOCKED)
    log = rows.select("title", F.col("epoch_s").alias("timestamp"), F.col("score").alias("is_bot_predicted"),
                      "time_interval", "comment", edit_size().cast("bigint").alias("edit_size"),
                      formatted_time("epoch_s").alias("formatted_time"))
    target = path or work_dir(spark, "scored-log")
    write_log(log, target, SCORED_LOG_SCHEMA)
    return read_log(spark, target, SCORED_LOG_SCHEMA)
