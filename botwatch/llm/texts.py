"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.sources.tables import read_table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

#: Rows per Arrow batch of whole texts. Single texts can be megabytes long, so Spark's default of
#: 10,000 rows could fill a Python worker.
TEXT_BATCH_ROWS = 500

#: Rows of a few short columns that are sent to every executor; beyond, Spark shuffles both sides of a join.
BROADCAST_ROWS = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches at ``TEXT_BATCH_ROWS`` rows or fewer."""
    now = int(spark.conf.get(_BATCH_SETTING))
    if now <= 0 or now > TEXT_BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(TEXT_BATCH_ROWS))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return read_table(spark, folder, "documents")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows; counted, so best materialized before."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def utf8_slices(texts: pa.Array):
    """The UTF-8 bytes of each text of an Arrow string array; None for null."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    view = memoryview(data) if data is not None else memoryview(b"")
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(texts)):
        yield bytes(view[ends[i]:ends[i + 1]]) if valid[i] else None


def code_points_before(text: bytes, offsets: list[int]) -> list[int]:
    """How many characters of a UTF-8 text start before each byte offset."""
    starts = np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)
    return [int(starts[o - 1]) if o > 0 else 0 for o in offsets]
