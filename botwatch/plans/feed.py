"""Jobs over the captured raw feed ``change_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch.session import work_dir
from botwatch.sources.feed import (EDIT_FIELDS, parse_edits as parse_op, payload_lines,
                                   quarantine as quarantine_op, sample_lines)
from botwatch.sources.tables import read_table


def sse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload lines of the capture with their ``data: `` prefix stripped."""
    return payload_lines(read_table(spark, folder, "change_lines")).select("line_id", "payload")


SSE_PAYLOADS_SQL = """
SELECT line_id, substr(value, 7) AS payload FROM change_lines WHERE starts_with(value, 'data: ')
"""


def parse_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, validated edits of every payload line of the capture."""
    p = payload_lines(read_table(spark, folder, "change_lines"))
    return parse_op(p).select("line_id", *EDIT_FIELDS)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Payload lines that fail validation, with the reason, written to a quarantine table and read back."""
    p = payload_lines(read_table(spark, folder, "change_lines"))
    path = work_dir(spark, "quarantine")
    quarantine_op(p).select("line_id", "payload", "reason").write.parquet(path)
    return spark.read.parquet(path)


def sample_edits(spark: SparkSession, folder: str, seed: int = 42, fraction: float = 0.2) -> DataFrame:
    """A repeatable one-fifth sample of raw feed lines, before parsing."""
    return sample_lines(read_table(spark, folder, "change_lines"), fraction, seed).select("line_id", "value")
