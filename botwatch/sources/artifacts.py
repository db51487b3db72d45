"""Portable Bloom-filter artifacts: JSON objects {size, hash_count, fp_rate, inserted, bit_array}.

The insert count is saved with the bits so a loaded filter can still report
its expected false-positive probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTIFACT_SCHEMA = T.StructType([
    T.StructField("size", T.LongType()),
    T.StructField("hash_count", T.IntegerType()),
    T.StructField("fp_rate", T.DoubleType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("bit_array", T.ArrayType(T.IntegerType())),
])


def write_artifact(artifact: DataFrame, path: str) -> None:
    """Write one or more artifact rows as JSON lines into a new folder ``path`` (never replaces one)."""
    (artifact.select(*[f.name for f in ARTIFACT_SCHEMA.fields]).coalesce(1)
     .write.mode("errorifexists").option("ignoreNullFields", "false").json(path))


def read_artifact(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Artifacts written by ``write_artifact``; ``multi_line`` reads one pretty-printed object per file."""
    return spark.read.schema(ARTIFACT_SCHEMA).option("multiLine", str(multi_line).lower()).json(path)
