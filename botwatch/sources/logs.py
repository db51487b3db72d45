"""CSV edit logs: the labelled training log and the serving (scored) log.

The dialect keeps every text field intact on a round trip: quotes are doubled
inside quoted fields, multi-line fields are allowed on read, surrounding
whitespace is never trimmed, and empty strings are written as empty fields so
they read back as null, like any missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRAINING_LOG_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("bot_ground_truth", T.BooleanType()),
    T.StructField("time_interval", T.DoubleType()),
    T.StructField("comment", T.StringType()),
    T.StructField("edit_size", T.LongType()),
    T.StructField("formatted_time", T.StringType()),
])

# The training log with its line position, for jobs that order ties by write order.
NUMBERED_LOG_SCHEMA = T.StructType([T.StructField("log_row", T.LongType()), *TRAINING_LOG_SCHEMA.fields])

SCORED_LOG_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("is_bot_predicted", T.DoubleType()),
    T.StructField("time_interval", T.DoubleType()),
    T.StructField("comment", T.StringType()),
    T.StructField("edit_size", T.LongType()),
    T.StructField("formatted_time", T.StringType()),
])

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def write_log(df: DataFrame, path: str, schema: T.StructType, mode: str = "append") -> None:
    """Append (or write) rows to a CSV log folder with a header in each part file."""
    df.select(*[f.name for f in schema.fields]).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV log read with a declared schema; quoted fields may span lines."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
