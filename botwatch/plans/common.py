"""Shared building blocks of the archive queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions import comment_keywords, edit_size, keyword_flag, standin_score
from botwatch.functions.text import KEYWORDS
from botwatch.operators.intervals import title_interval
from botwatch.operators.splits import chronological_split
from botwatch.sources.tables import read_table, read_valid_edits

SPLIT_FRACTIONS = (0.8, 0.1)


def scored_edits(spark: SparkSession, folder: str, interval: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Valid edits with keywords, the stand-in score and (optionally) the title interval, the same for all copies of a row."""
    e = (read_valid_edits(spark, folder, extra).withColumn("keywords", comment_keywords("comment"))
         .withColumn("score", standin_score("comment"))
         .withColumn("edit_size", edit_size()))
    return title_interval(e, copies_alike=True) if interval else e


def split_edits(spark: SparkSession, folder: str, interval: bool = False, extra: list[str] | None = None,
                only: str | None = None) -> DataFrame:
    """Scored valid edits with the chronological ``split`` column; with ``only``, those of one split.

    The split comes first, since it reads the edits several times; intervals then need all splits.
    """
    e = chronological_split(scored_edits(spark, folder, extra=extra), "epoch_s", "seq",
                            *SPLIT_FRACTIONS, only=None if interval else only)
    if interval:
        e = title_interval(e, copies_alike=True)
        e = e.filter(F.col("split") == only) if only else e
    return e


def keyword_flags(df: DataFrame, comment_col: str = "comment") -> DataFrame:
    """Add one 0/1 column per keyword plus ``generic_edit`` (1 exactly when the others are 0)."""
    out = df
    for k in KEYWORDS:
        out = out.withColumn(k, keyword_flag(comment_col, k).cast("int"))
    none = F.lit(0)
    for k in KEYWORDS:
        none = none + F.col(k)
    return out.withColumn("generic_edit", (none == 0).cast("int"))


def bot_filter_row(spark: SparkSession, folder: str, filter_id: int) -> DataFrame:
    """One saved filter of ``bot_filters``."""
    return read_table(spark, folder, "bot_filters").filter(F.col("filter_id") == F.lit(filter_id))
