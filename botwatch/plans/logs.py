"""Training-log jobs: write the labelled log, read it back intact, coerce it for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions import edit_size, formatted_time
from botwatch.operators.intervals import title_interval
from botwatch.session import materialize, work_dir
from botwatch.sources.logs import TRAINING_LOG_SCHEMA, read_log, write_log
from botwatch.sources.tables import read_table, read_valid_edits


def training_log_rows(edits: DataFrame, *more: str) -> DataFrame:
    """The eight training-log columns of valid edits that already carry ``time_interval``, after the columns ``more``."""
    return edits.select(*more, "title", "username", F.col("epoch_s").alias("timestamp"),
                        F.col("is_bot").alias("bot_ground_truth"), "time_interval", "comment",
                        edit_size().cast("bigint").alias("edit_size"),
                        formatted_time("epoch_s").alias("formatted_time"))


def write_training_log(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the labelled training log of the whole archive as CSV with a header; return it as read back."""
    rows = training_log_rows(title_interval(read_valid_edits(spark, folder)))
    target = path or work_dir(spark, "training-log")
    write_log(rows, target, TRAINING_LOG_SCHEMA)
    return read_log(spark, target, TRAINING_LOG_SCHEMA)


def read_training_log(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write ``edit_log`` as a CSV log and read it back with the declared training-log schema."""
    log = read_table(spark, folder, "edit_log")
    target = path or work_dir(spark, "edit-log-csv")
    write_log(log, target, TRAINING_LOG_SCHEMA)
    return read_log(spark, target, TRAINING_LOG_SCHEMA)


def coerce_training_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric size with unknowns as 0.0, and the label as integer 0/1."""
    log = read_table(spark, folder, "edit_log")
    return log.select("log_row", F.coalesce(F.col("edit_size").cast("double"), F.lit(0.0)).alias("edit_size"),
                      F.when(F.col("bot_ground_truth"), 1).otherwise(0).cast("int").alias("label"),
                      "time_interval")


def rebuild_training_log(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the training log with each change once, by its first valid delivery, and intervals in event order.

    Replays and late deliveries change no row. The log is a Parquet table, which keeps empty titles apart from null.
    """
    edits = read_valid_edits(spark, folder, ["rc_id"])
    first = F.min_by(F.struct(*[c for c in edits.columns if c not in ("rc_id", "seq")]), "seq").alias("first")
    changes = materialize(edits.groupBy("rc_id").agg(first).select("rc_id", "first.*"))
    rows = title_interval(changes, order_col="epoch_s", tie_col="rc_id").select(
        "rc_id", "title", F.nullif("username", F.lit("")).alias("username"), F.nullif("comment", F.lit("")).alias("comment"),
        "is_bot", "epoch_s", "time_interval", "length_old", "length_new")
    target = path or work_dir(spark, "rebuilt-log")
    log = training_log_rows(rows, "rc_id")
    log.write.parquet(target)
    return spark.read.schema(log.schema).parquet(target)


REBUILD_TRAINING_LOG_SQL = """
WITH k AS (SELECT * FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY rc_id ORDER BY seq) = 1)
SELECT rc_id, title, nullif(username, '') AS username, epoch_s AS timestamp, is_bot AS bot_ground_truth,
       epoch_s - lag(epoch_s) OVER (PARTITION BY title ORDER BY epoch_s, rc_id) AS time_interval,
       nullif(comment, '') AS comment, CAST("length"."new" - "length"."old" AS BIGINT) AS edit_size,
       strftime(make_timestamp(CAST(floor(epoch_s) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS formatted_time
FROM k
"""

COERCE_TRAINING_COLUMNS_SQL = """
SELECT log_row, coalesce(CAST(edit_size AS DOUBLE), 0.0) AS edit_size,
       CAST(CASE WHEN bot_ground_truth THEN 1 ELSE 0 END AS INT) AS label, time_interval
FROM edit_log
"""

WRITE_TRAINING_LOG_SQL = """
SELECT nullif(title, '') AS title, nullif(username, '') AS username, epoch_s AS timestamp,
       is_bot AS bot_ground_truth,
       epoch_s - lag(epoch_s) OVER (PARTITION BY title ORDER BY seq) AS time_interval,
       nullif(comment, '') AS comment, CAST("length"."new" - "length"."old" AS BIGINT) AS edit_size,
       strftime(make_timestamp(CAST(floor(epoch_s) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') AS formatted_time
FROM wiki_edits WHERE is_bot IS NOT NULL AND epoch_s IS NOT NULL
"""

READ_TRAINING_LOG_SQL = """
SELECT nullif(title, '') AS title, nullif(username, '') AS username, timestamp, bot_ground_truth,
       time_interval, nullif(comment, '') AS comment, edit_size, nullif(formatted_time, '') AS formatted_time
FROM edit_log
"""
