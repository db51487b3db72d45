"""Readers for the edit archive tables and the valid-edit view.

``wiki_edits`` holds one row per delivered change; ``seq`` is the arrival
order and whole-row copies share it. A valid edit carries both a bot flag and
an event time; every other column may be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIKI_EDITS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("rc_id", T.LongType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("namespace", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("epoch_s", T.DoubleType()),
    T.StructField("comment", T.StringType()),
    T.StructField("minor", T.BooleanType()),
    T.StructField("length", T.StructType([T.StructField("old", T.LongType()), T.StructField("new", T.LongType())])),
])

CHANGE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

EDIT_COLUMNS = ["seq", "title", "username", "is_bot", "epoch_s", "comment", "length_old", "length_new"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def flatten_edits(edits: DataFrame) -> DataFrame:
    """Add ``length_old`` / ``length_new`` from the ``length`` struct (null when it is null)."""
    return (edits.withColumn("length_old", F.col("length.old"))
            .withColumn("length_new", F.col("length.new")))


def valid_edits(edits: DataFrame) -> DataFrame:
    """Rows with a non-null bot flag and event time; null title, user or comment are kept.

    Repeated rows stay repeated. The predicate reaches the Parquet scan as a
    pushed filter.
    """
    return flatten_edits(edits.filter(F.col("is_bot").isNotNull() & F.col("epoch_s").isNotNull()))


def read_valid_edits(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Valid edits of ``<folder>/wiki_edits.parquet`` with the flat edit columns (plus ``columns``)."""
    extra = [c for c in (columns or []) if c not in EDIT_COLUMNS]
    return valid_edits(read_table(spark, folder, "wiki_edits")).select(*EDIT_COLUMNS, *extra)


def known_bots(edits: DataFrame) -> DataFrame:
    """Distinct non-null usernames having a bot-labelled edit (``username``)."""
    return (edits.filter(F.col("is_bot") & F.col("username").isNotNull())
            .select("username").distinct())
