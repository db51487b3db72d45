"""Streaming jobs over the feed and the edits, live or replayed.

The ``run_`` functions take a streaming DataFrame from any source and a folder
``root`` for checkpoint and output; a new call with the same folder continues
where the last one stopped. They end when the input is used up, unless ``live``
is set: then they wait for more until their stop rule or another thread stops
the query. The functions that take a table folder replay its
table (``sources.replay``) through them to the end and return what the sink
holds. Sinks are exactly-once: the file sink's commit log, or
``foreachBatch`` writes that overwrite a folder named by the batch id, so a
retried or restarted batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions import comment_keywords, edit_size, formatted_time, standin_score
from botwatch.functions.score import ONLINE_THRESHOLD
from botwatch.models.classifier import bot_probability, bot_probability_by_features, load_model
from botwatch.operators.bloom import BloomShape, merge_words, probe, set_bit_count, words_from_bit_array, words_from_positions
from botwatch.operators.cascade import BLOCKED, BOT, HUMAN, SEED_ORDER, batch_start, decide, expand_copies
from botwatch.operators.metrics import label_counts
from botwatch.operators.ranking import running_before
from botwatch.plans.common import bot_filter_row
from botwatch.plans.filters import DEFAULT_FILTER_ID, saved_filter
from botwatch.plans.model import train_bot_classifier, trained
from botwatch.session import materialize, work_dir
from botwatch.sources.artifacts import read_artifact, write_artifact
from botwatch.sources.feed import EDIT_FIELDS, keep_fraction, parse_edits, parse_payloads, payload_lines
from botwatch.sources.logs import SCORED_LOG_SCHEMA, TRAINING_LOG_SCHEMA, read_log, write_log
from botwatch.sources.replay import replay_stream, write_replay
from botwatch.sources.tables import CHANGE_LINES_SCHEMA, WIKI_EDITS_SCHEMA, read_table, valid_edits
from botwatch.streaming.runner import FIVE_SECONDS, run_stream
from botwatch.streaming.state import batch_intervals, with_last_times
from botwatch.streaming.versions import GrowingTable

log = logging.getLogger(__name__)
REPLAY_CHUNKS = 3
COUNTS = ("total", "bots", "humans")


def _replay(spark: SparkSession, folder: str, table: str, root: str, chunks: int = REPLAY_CHUNKS) -> DataFrame:
    order = "line_id" if table == "change_lines" else "seq"
    schema = CHANGE_LINES_SCHEMA if table == "change_lines" else WIKI_EDITS_SCHEMA
    files = write_replay(read_table(spark, folder, table), order, f"{root}/capture", chunks)
    return replay_stream(spark, f"{root}/capture", schema, files)


def _parquet_sink(df: DataFrame, root: str, name: str = "out"):
    return (df.writeStream.format("parquet").option("path", f"{root}/{name}")
            .option("checkpointLocation", f"{root}/checkpoint-{name}").outputMode("append"))


def _batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything written per batch under ``path`` (``batch_id=N`` folders), without the batch column."""
    return spark.read.parquet(path).drop("batch_id")


def _interval_sink(edits: DataFrame, root: str, finish: Callable[[DataFrame], DataFrame], copies_alike: bool = False):
    """Writer of a stream of edits that stores what ``finish`` makes of each batch with its title intervals."""
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        finish(batch_intervals(batch, copies_alike=copies_alike)).write.mode("overwrite").parquet(f"{root}/out/batch_id={batch_id}")
        batch.unpersist()

    return with_last_times(edits).writeStream.foreachBatch(store).option("checkpointLocation", f"{root}/checkpoint-out")


def _batches_done(spark: SparkSession, path: str) -> int:
    """How many batches have written under ``path``."""
    try:
        return int(spark.read.parquet(path).agg(F.max("batch_id")).collect()[0][0]) + 1
    except AnalysisException:
        return 0


def stream_edit_lines(spark: SparkSession, folder: str, trigger: dict = FIVE_SECONDS) -> DataFrame:
    """Ingest the raw feed as a stream of lines in 5-second micro-batches, replayed from capture files."""
    root = work_dir(spark, "edit-lines")
    return run_edit_lines(_replay(spark, folder, "change_lines", root), root, trigger)


def run_edit_lines(lines: DataFrame, root: str, trigger: dict = FIVE_SECONDS, live: bool = False) -> DataFrame:
    """Store a stream of feed lines."""
    run_stream(_parquet_sink(lines, root, "lines"), trigger, live=live)
    return lines.sparkSession.read.schema(lines.schema).parquet(f"{root}/lines")


def stream_parse_edits(spark: SparkSession, folder: str, trigger: dict = FIVE_SECONDS) -> DataFrame:
    """Parse and validate the feed as a stream; rejected payloads go to a quarantine sink with a reason."""
    root = work_dir(spark, "parse-stream")
    return run_parse_edits(_replay(spark, folder, "change_lines", root), root, trigger)


def run_parse_edits(lines: DataFrame, root: str, trigger: dict = FIVE_SECONDS, live: bool = False) -> DataFrame:
    """Valid edits of a stream of feed lines; rejected payloads lie under ``root/quarantine``."""
    parsed = parse_payloads(payload_lines(lines))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        (batch.filter(F.col("reason").isNull()).select("line_id", *EDIT_FIELDS)
         .write.mode("overwrite").parquet(f"{root}/edits/batch_id={batch_id}"))
        (batch.filter(F.col("reason").isNotNull()).select("line_id", "payload", "reason")
         .write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}"))
        batch.unpersist()

    w = parsed.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    run_stream(w, trigger, live=live)
    return _batches(lines.sparkSession, f"{root}/edits")


def stream_title_interval(spark: SparkSession, folder: str, trigger: dict = FIVE_SECONDS,
                          restart_after: int | None = 1) -> DataFrame:
    """Title intervals with each page's last time carried across batches (stopped and resumed once)."""
    root = work_dir(spark, "interval-stream")
    edits = _replay(spark, folder, "wiki_edits", root)
    if restart_after:
        run_title_interval(edits, root, trigger, stop_after_batches=restart_after)
    return run_title_interval(edits, root, trigger)


def run_title_interval(edits: DataFrame, root: str, trigger: dict = FIVE_SECONDS,
                       stop_after_batches: int | None = None, live: bool = False) -> DataFrame:
    """Title intervals of a stream of edits."""
    w = _interval_sink(valid_edits(edits).select("seq", "title", "epoch_s"), root,
                       lambda batch: batch.select("seq", "title", "time_interval"))
    run_stream(w, trigger, stop_after_batches=stop_after_batches, live=live)
    return _batches(edits.sparkSession, f"{root}/out")


def stream_running_counts(spark: SparkSession, folder: str, trigger: dict = FIVE_SECONDS) -> DataFrame:
    """Running totals of edits, bot edits and human edits, published after every batch."""
    root = work_dir(spark, "running-counts")
    counts = run_running_counts(_replay(spark, folder, "wiki_edits", root), root, trigger)
    last = counts.agg(F.max("batch_id")).collect()[0][0]
    return counts.filter(F.col("batch_id") == F.lit(last)).select("total", "bots", "humans")


def run_running_counts(edits: DataFrame, root: str, trigger: dict = FIVE_SECONDS, live: bool = False) -> DataFrame:
    """``total``, ``bots`` and ``humans`` after each ``batch_id`` of a stream of edits, and those of the batch (``new_``)."""
    totals = valid_edits(edits).agg(*label_counts("is_bot"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = batch.collect()[0]
        before = spark.read.parquet(f"{root}/totals/batch_id={batch_id - 1}").collect()[0] if batch_id else None
        new = {c: now[c] - (before[c] if before else 0) for c in COUNTS}
        _store_counts(batch, f"{root}/totals/batch_id={batch_id}", batch_id, new)

    w = (totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{root}/checkpoint"))
    run_stream(w, trigger, live=live)
    return edits.sparkSession.read.parquet(f"{root}/totals")


def _store_counts(totals: DataFrame, path: str, batch_id: int, new: dict[str, int]) -> None:
    """Write the one row of running ``totals`` with the counts of its batch, and log it."""
    totals = totals.select(*COUNTS, *[F.lit(new[c]).cast("bigint").alias(f"new_{c}") for c in COUNTS])
    totals.write.mode("overwrite").parquet(path)
    log.info("batch %s: %s", batch_id, new)


def stream_drop_known_bots(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID,
                           trigger: dict = FIVE_SECONDS) -> DataFrame:
    """Drop streamed edits whose account hits a saved filter, loaded once and probed in every batch."""
    root = work_dir(spark, "drop-bots-stream")
    shape, words, _ = saved_filter(spark, folder, filter_id)
    words = materialize(words)
    return run_drop_known_bots(_replay(spark, folder, "wiki_edits", root), words, shape, root, trigger)


def run_drop_known_bots(edits: DataFrame, words: DataFrame, shape: BloomShape, root: str,
                        trigger: dict = FIVE_SECONDS, live: bool = False) -> DataFrame:
    """Edits of a stream whose account misses the filter of ``words``."""
    edits = valid_edits(edits).select("seq", "username")
    kept = probe(edits, "username", words, shape).filter(~F.col("hit")).select("seq", "username")
    run_stream(_parquet_sink(kept, root), trigger, live=live)
    return edits.sparkSession.read.schema(kept.schema).parquet(f"{root}/out")


def stream_score_edits(spark: SparkSession, folder: str, trigger: dict = FIVE_SECONDS,
                       model_path: str | None = None) -> DataFrame:
    """Score streamed edits with a saved classifier (loaded once); intervals carry across batches."""
    if model_path is None:
        _, _, model_path = trained(spark, folder)
    root = work_dir(spark, "score-stream")
    return run_score_edits(_replay(spark, folder, "wiki_edits", root), model_path, root, trigger)


def run_score_edits(edits: DataFrame, model_path: str, root: str, trigger: dict = FIVE_SECONDS, live: bool = False) -> DataFrame:
    """Bot probabilities of a stream of edits by a saved classifier."""
    model = load_model(model_path)
    edits = valid_edits(edits).select(
        "seq", "title", "epoch_s", "comment", "length_old", "length_new")

    def scored(batch: DataFrame) -> DataFrame:
        features = batch.withColumn("keywords", comment_keywords("comment")).withColumn("edit_size", edit_size())
        features = materialize(features.select("seq", "time_interval", "edit_size", "keywords"))
        return bot_probability_by_features(model, features, "probability").select("seq", "probability")

    run_stream(_interval_sink(edits, root, scored, copies_alike=True), trigger, live=live)
    return _batches(edits.sparkSession, f"{root}/out")


def stream_cascade(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID,
                   trigger: dict = FIVE_SECONDS, threshold: float = ONLINE_THRESHOLD) -> DataFrame:
    """The serving cascade over the replayed edits, starting from a saved filter."""
    root = work_dir(spark, "cascade-stream")
    shape, words, row = saved_filter(spark, folder, filter_id)
    inserted = int(row.select(F.coalesce(F.col("inserted"), F.lit(0))).collect()[0][0])
    return run_cascade(_replay(spark, folder, "wiki_edits", root), materialize(words), shape, inserted, root, trigger, threshold)


def run_cascade(edits: DataFrame, seed_words: DataFrame, shape: BloomShape, saved_inserted: int, root: str,
                trigger: dict = FIVE_SECONDS, threshold: float = ONLINE_THRESHOLD, live: bool = False) -> DataFrame:
    """The serving cascade on a stream of edits with the score that follows from comments."""
    edits = valid_edits(edits).select("seq", "username", "title", "epoch_s", "comment", "length_old", "length_new")
    return serve_edits(edits, lambda batch: batch.withColumn("score", standin_score("comment")), seed_words, shape,
                       saved_inserted, root, trigger, threshold, live=live).select("seq", "username", "score", "decision")


def serve_edits(edits: DataFrame, add_score: Callable[[DataFrame], DataFrame], seed_words: DataFrame, shape: BloomShape,
                saved_inserted: int, root: str, trigger: dict = FIVE_SECONDS, threshold: float = ONLINE_THRESHOLD,
                stop_after_batches: int | None = None, live: bool = False) -> DataFrame:
    """Serve a stream of edits in order of ``seq``: gate on the filter, score, and add the accounts of bots to the filter.

    ``add_score`` adds the column ``score`` to a batch that has ``time_interval``, comment and lengths. Every edit comes
    back with its score and decision, from ``root/decisions``. Each batch also writes the edits that it lets through to
    ``root/scored-log`` (CSV with a header), the filter's inserts and fill to ``root/stats``, and its decisions and those
    so far to ``root/counts``.

    The filter is a ``GrowingTable`` of set bits: a batch starts from what the last one left and stores what it adds. A
    retried or restarted batch recomputes the same outputs from the same inputs, so nothing is added twice.
    """
    spark = edits.sparkSession
    edits = with_last_times(edits)
    filter_words = GrowingTable(spark, f"{root}/filter", "word_idx long, bits long", merge_words, seed_words)

    def step(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is written once and read back: the cascade's several jobs then run as an
        # ordinary batch plan (adaptive partition coalescing applies) from a cut lineage.
        batch.persist()
        batch_intervals(batch, rank_col="arrival_rank").write.mode("overwrite").parquet(f"{root}/input/batch_id={batch_id}")
        batch.unpersist()
        scored = add_score(spark.read.parquet(f"{root}/input/batch_id={batch_id}"))
        before = spark.read.parquet(f"{root}/stats/batch_id={batch_id - 1}").collect()[0] if batch_id else None
        inserted = before["inserted"] if before else saved_inserted
        carry = ("title", "epoch_s", "time_interval", "comment", "length_old", "length_new")
        d, fs = decide(scored, "username", "score", filter_words.before(batch_id), shape, threshold, carry, tiebreak="arrival_rank")
        rows = expand_copies(d, ["seq", "username", "score", *carry])
        rows.write.mode("overwrite").parquet(f"{root}/decisions/batch_id={batch_id}")
        rows = spark.read.parquet(f"{root}/decisions/batch_id={batch_id}")
        filter_words.add(batch_id, words_from_positions(fs.filter(F.col("first_seq") != F.lit(SEED_ORDER)).select("pos")))
        emitted = rows.filter(F.col("decision") != BLOCKED).select(
            "title", F.col("epoch_s").alias("timestamp"), F.col("score").alias("is_bot_predicted"),
            "time_interval", "comment",
            edit_size().cast("bigint").alias("edit_size"), formatted_time("epoch_s").alias("formatted_time"))
        write_log(emitted, f"{root}/scored-log/batch_id={batch_id}", SCORED_LOG_SCHEMA, mode="overwrite")
        new = rows.agg(F.count("*").alias("total"), F.count_if(F.col("decision") == BOT).alias("bots"),
                       F.count_if(F.col("decision") == HUMAN).alias("humans")).collect()[0].asDict()
        earlier = spark.read.parquet(f"{root}/counts/batch_id={batch_id - 1}").collect()[0] if batch_id else None
        totals = spark.range(1).select(*[F.lit(new[c] + (earlier[c] if earlier else 0)).cast("bigint").alias(c) for c in COUNTS])
        _store_counts(totals, f"{root}/counts/batch_id={batch_id}", batch_id, new)
        words = filter_words.before(batch_id + 1)
        bits = words.agg(set_bit_count(words)).collect()[0][0]
        spark.createDataFrame([(batch_id, inserted + new["bots"], bits / shape.m)],
                              "batch_id long, inserted long, fill_ratio double").write.mode("overwrite").parquet(
            f"{root}/stats/batch_id={batch_id}")

    w = edits.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoint")
    run_stream(w, trigger, stop_after_batches=stop_after_batches, live=live)
    return _batches(spark, f"{root}/decisions")


def serve_raw_feed(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID, trigger: dict = FIVE_SECONDS,
                   model_path: str | None = None, restart_after: int | None = 1) -> DataFrame:
    """Serve the replayed feed with a saved filter and the classifier of the training log (stopped and resumed once).

    The classifier is trained first, unless ``model_path`` names a saved one.
    """
    root = work_dir(spark, "serve-feed")
    if model_path is None:
        train_bot_classifier(spark, folder, f"{root}/training")
        model_path = f"{root}/training/model"
    write_artifact(bot_filter_row(spark, folder, filter_id), f"{root}/artifact")
    lines = _replay(spark, folder, "change_lines", root)
    if restart_after:
        run_serve_feed(lines, f"{root}/artifact", model_path, root, trigger, stop_after_batches=restart_after)
    return run_serve_feed(lines, f"{root}/artifact", model_path, root, trigger)


def run_serve_feed(lines: DataFrame, artifact_path: str, model_path: str, root: str, trigger: dict = FIVE_SECONDS,
                   threshold: float = ONLINE_THRESHOLD, stop_after_batches: int | None = None, live: bool = False) -> DataFrame:
    """Serve a stream of feed lines: parse, gate on the filter, score with the saved classifier, grow the filter.

    The filter starts from a saved JSON artifact. Every parsed edit comes back, by ``line_id``, with its interval, its bot
    probability (null if it was blocked) and its decision. ``serve_edits`` says what else lies under ``root``.
    """
    artifact = read_artifact(lines.sparkSession, artifact_path)
    saved = artifact.select("size", "hash_count", F.coalesce("inserted", F.lit(0)).alias("inserted")).collect()[0]
    words, classifier = materialize(words_from_bit_array(artifact, ())), load_model(model_path)
    edits = parse_edits(payload_lines(lines)).select(
        F.col("line_id").alias("seq"), "username", "title", "epoch_s", "comment", "length_old", "length_new")

    def add_probability(batch: DataFrame) -> DataFrame:
        features = batch.withColumn("keywords", comment_keywords("comment")).withColumn("edit_size", edit_size())
        return bot_probability(classifier, features, "score").select(*batch.columns, "score")

    served = serve_edits(edits, add_probability, words, BloomShape(saved["size"], saved["hash_count"]), saved["inserted"], root,
                         trigger, threshold, stop_after_batches, live)
    return served.select(F.col("seq").alias("line_id"), "username", "time_interval",
                         F.when(F.col("decision") != BLOCKED, F.col("score")).alias("probability"), "decision")


def stream_hourly_activity(spark: SparkSession, folder: str, trigger: dict = FIVE_SECONDS, restart_after: int | None = 1) -> DataFrame:
    """Edits per wiki and event hour of the replayed archive, each change once (stopped and resumed once)."""
    root = work_dir(spark, "hourly-activity")
    edits = _replay(spark, folder, "wiki_edits", root)
    if restart_after:
        run_hourly_activity(edits, root, trigger, stop_after_batches=restart_after)
    return run_hourly_activity(edits, root, trigger)


def run_hourly_activity(edits: DataFrame, root: str, trigger: dict = FIVE_SECONDS,
                        stop_after_batches: int | None = None, live: bool = False) -> DataFrame:
    """``edits``, ``bot_edits`` and ``human_edits`` per ``wiki`` and ``hour_start`` of a stream of edits in order of ``seq``.

    The state store keeps each change's first valid edit, so later deliveries of it change nothing. A batch brings the
    changes that it touches; those first delivered after all earlier batches are new. Their hours, however old, get new
    totals, which every batch publishes under ``root/updates``.
    """
    spark = edits.sparkSession
    counts = ("edits", "bot_edits", "human_edits")
    first = (valid_edits(edits).groupBy("rc_id")
             .agg(F.min_by(F.struct("seq", "wiki", "epoch_s", "is_bot"), "seq").alias("first")).select("first.*"))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("wiki", "hour_start").agg(*[F.sum(c).alias(c) for c in counts])

    schema = "wiki string, hour_start timestamp, " + ", ".join(f"{c} long" for c in counts)
    hours = GrowingTable(spark, f"{root}/hours", schema, summed)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        seen = spark.read.parquet(f"{root}/seen/batch_id={batch_id - 1}").collect()[0][0] if batch_id else None
        new = batch if seen is None else batch.filter(F.col("seq") > F.lit(seen))
        hour = F.timestamp_seconds(F.floor(F.col("epoch_s") / 3600) * 3600)
        hours.add(batch_id, new.groupBy("wiki", hour.alias("hour_start")).agg(
            F.count("*").alias("edits"), F.count_if("is_bot").alias("bot_edits"), F.count_if(~F.col("is_bot")).alias("human_edits")))
        touched = new.select("wiki", hour.alias("hour_start")).distinct()
        hours.before(batch_id + 1).join(touched, ["wiki", "hour_start"], "left_semi").write.mode("overwrite").parquet(
            f"{root}/updates/batch_id={batch_id}")
        batch.agg(F.greatest(F.max("seq"), F.lit(seen).cast("long")).alias("seq")).write.mode("overwrite").parquet(f"{root}/seen/batch_id={batch_id}")
        batch.unpersist()

    w = first.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{root}/checkpoint")
    run_stream(w, trigger, stop_after_batches=stop_after_batches, live=live)
    return hours.before(_batches_done(spark, f"{root}/seen"))


UNTIL_STATE = ("done_batches long, done_total long, done_bots long, done_humans long, last_done timestamp, "
               "open_start timestamp, open_total long, open_bots long, open_humans long, reached boolean")


def stream_until_count(spark: SparkSession, folder: str, limit: int = 40_000, seconds: int = 5,
                       trigger: dict = FIVE_SECONDS) -> DataFrame:
    """Replay the edits and stop after the first 5-second window that brings valid edits to ``limit``."""
    root = work_dir(spark, "until-count")
    return run_until_count(_replay(spark, folder, "wiki_edits", root), root, limit, seconds, trigger)


def run_until_count(edits: DataFrame, root: str, limit: int = 40_000, seconds: int = 5,
                    trigger: dict = FIVE_SECONDS, live: bool = False) -> DataFrame:
    """Read a stream of edits until the first window of ``seconds`` that brings valid edits to ``limit``.

    Each micro-batch folds its per-window counts into one carried state row:
    totals of the completed windows (a window is complete once a later window
    has arrived, since arrival time only grows) and the counts of the window
    still open. Work per batch depends on the batch, not on the stream's age.
    The query is stopped as soon as the completed windows reach the limit. A ``live`` feed may fall silent before: the
    query then waits.
    """
    spark = edits.sparkSession
    valid = valid_edits(edits)
    empty = (0, 0, 0, 0, None, None, 0, 0, 0, False)

    def previous(batch_id: int):
        if batch_id == 0:
            return empty
        return tuple(spark.read.parquet(f"{root}/state/batch_id={batch_id - 1}").collect()[0])

    def fold(prev: tuple, windows: DataFrame, final: bool) -> tuple:
        done_b, done_t, done_bo, done_h, last_done, open_s, open_t, open_bo, open_h, reached = prev
        if reached:
            return prev
        if open_s is not None:
            carried = spark.createDataFrame([(open_s, open_t, open_bo, open_h)],
                                            "batch_start timestamp, total long, bots long, humans long")
            windows = windows.unionByName(carried)
        w = windows.groupBy("batch_start").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("total", "bots", "humans")])
        latest = w.agg(F.max("batch_start")).collect()[0][0]
        if latest is None:
            return prev
        complete = w if final else w.filter(F.col("batch_start") < F.lit(latest))
        day = F.floor(F.unix_seconds("batch_start") / F.lit(86400))
        taken = (running_before(complete, "batch_start", ["total"], coarse=day)
                 .filter(F.lit(done_t) + F.col("total_before") < F.lit(limit)))
        t = taken.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("t"), F.sum("bots").alias("b"),
                      F.sum("humans").alias("h"), F.max("batch_start").alias("last")).collect()[0]
        done_b, done_t = done_b + t["n"], done_t + (t["t"] or 0)
        done_bo, done_h = done_bo + (t["b"] or 0), done_h + (t["h"] or 0)
        last_done = t["last"] or last_done
        reached = done_t >= limit
        opened = None if final else w.filter(F.col("batch_start") == F.lit(latest)).collect()[0]
        if opened is None:
            return (done_b, done_t, done_bo, done_h, last_done, None, 0, 0, 0, reached)
        return (done_b, done_t, done_bo, done_h, last_done, opened["batch_start"], opened["total"],
                opened["bots"], opened["humans"], reached)

    def step(batch: DataFrame, batch_id: int) -> None:
        windows = batch.groupBy(batch_start(F.col("received_at"), seconds).alias("batch_start")).agg(
            *label_counts("is_bot"))
        state = fold(previous(batch_id), windows, final=False)
        spark.createDataFrame([state], UNTIL_STATE).write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}")
        flag["reached"] = state[-1]

    flag = {"reached": previous(_batches_done(spark, f"{root}/state"))[-1]}
    w = valid.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/checkpoint")
    run_stream(w, trigger, stop_when=lambda: flag["reached"], live=live)
    state = previous(_batches_done(spark, f"{root}/state"))
    no_rows = spark.createDataFrame([], "batch_start timestamp, total long, bots long, humans long")
    state = fold(state, no_rows, final=True)
    return spark.createDataFrame([state[:5]], "batches long, total long, bots long, humans long, "
                                              "last_batch_start timestamp")


def collect_training_log(spark: SparkSession, folder: str, seed: int = 42, fraction: float = 0.2,
                         trigger: dict = FIVE_SECONDS, stop_after_batches: int | None = None,
                         root: str | None = None) -> DataFrame:
    """Collect the labelled training log from the raw feed stream into a CSV log.

    Payload lines are sampled (repeatably, before parsing), parsed and
    validated; title intervals come from the state store in line order; each
    batch overwrites its own part of the CSV log (``root/log``) and its label
    counts, of the batch and so far (``root/counts``).
    ``stop_after_batches`` stops the query early; running again with the same
    ``root`` resumes from the checkpoint.
    """
    root = root or work_dir(spark, "collect-log")
    lines = _replay(spark, folder, "change_lines", root)
    return run_collect_log(lines, root, seed, fraction, trigger, stop_after_batches)


def run_collect_log(lines: DataFrame, root: str, seed: int = 42, fraction: float = 0.2, trigger: dict = FIVE_SECONDS,
                    stop_after_batches: int | None = None, live: bool = False) -> DataFrame:
    """The labelled training log of a stream of feed lines."""
    payloads = payload_lines(lines)
    sampled = payloads.filter(keep_fraction(fraction, seed, "line_id", "value"))
    edits = parse_payloads(sampled).filter(F.col("reason").isNull()).select(
        "line_id", "title", "username", "is_bot", "epoch_s", "comment", "length_old", "length_new")

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        rows = batch_intervals(batch, order_col="line_id").select(
            "title", F.nullif(F.col("username"), F.lit("")).alias("username"), F.col("epoch_s").alias("timestamp"),
            F.col("is_bot").alias("bot_ground_truth"), "time_interval",
            F.nullif(F.col("comment"), F.lit("")).alias("comment"), edit_size().cast("bigint").alias("edit_size"),
            formatted_time("epoch_s").alias("formatted_time"))
        write_log(rows, f"{root}/log/batch_id={batch_id}", TRAINING_LOG_SCHEMA, mode="overwrite")
        new = batch.filter(~F.col("_carried")).agg(*label_counts("is_bot")).collect()[0].asDict()
        before = spark.read.parquet(f"{root}/counts/batch_id={batch_id - 1}").collect()[0] if batch_id else None
        totals = spark.range(1).select(*[F.lit(new[c] + (before[c] if before else 0)).cast("bigint").alias(c) for c in COUNTS])
        _store_counts(totals, f"{root}/counts/batch_id={batch_id}", batch_id, new)
        batch.unpersist()

    w = with_last_times(edits, order_col="line_id").writeStream.foreachBatch(append)
    run_stream(w.option("checkpointLocation", f"{root}/checkpoint"), trigger,
               stop_after_batches=stop_after_batches, live=live)
    return read_log(lines.sparkSession, f"{root}/log", TRAINING_LOG_SCHEMA).drop("batch_id")


def resume_collect_after_stop(spark: SparkSession, folder: str, seed: int = 42,
                              trigger: dict = FIVE_SECONDS) -> DataFrame:
    """Stop the collection stream after its first batch, restart it from the checkpoint, run to the end."""
    root = work_dir(spark, "collect-resume")
    lines = _replay(spark, folder, "change_lines", root)
    run_collect_log(lines, root, seed, trigger=trigger, stop_after_batches=1)
    return run_collect_log(lines, root, seed, trigger=trigger)
