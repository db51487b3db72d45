"""Distributed Bloom filters of account names or edit signatures.

A filter of ``m`` bits is a table of 64-bit words ``(word_idx, bits)``; bit
``i`` lives in word ``i >> 6`` at position ``i & 63``. Building explodes each
key's ``k`` positions and ORs them per word (``bit_or`` combines map-side, so a
key repeated a billion times costs one partial value per task). Probing looks
up each of the ``k`` words; the word table has at most ``ceil(m / 64)`` rows,
a bound known before any job runs, so it is broadcast only when that bound is
below ``BROADCAST_MAX_WORDS`` and is otherwise joined by shuffle on distinct keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botwatch.functions.murmur import bloom_positions

BROADCAST_MAX_WORDS = 1 << 22  # filters up to 268 Mbit (32 MiB of words, 56 million keys at a rate of 0.1) travel as one dense literal
WORD_SCHEMA = T.StructType([T.StructField("word_idx", T.LongType()), T.StructField("bits", T.LongType())])


@dataclass(frozen=True)
class BloomShape:
    """Filter geometry: ``m`` bits and ``k`` hash positions per key."""
    m: int
    k: int

    @property
    def words(self) -> int:
        return (self.m + 63) // 64


def bloom_shape(n: int, p: float) -> BloomShape:
    """m = ceil(-n ln p / (ln 2)^2), k = ceil(m ln 2 / n), with n at least 1."""
    n = max(int(n), 1)
    m = math.ceil(-n * math.log(p) / (math.log(2) ** 2))
    k = math.ceil(m * math.log(2) / n)
    return BloomShape(m, k)


def bloom_shape_columns(n: Column, p: float) -> tuple[Column, Column]:
    """The same sizing as Spark expressions over a count column (n floored at 1)."""
    nn = F.greatest(n, F.lit(1)).cast("double")
    m = F.ceil(-nn * F.log(F.lit(p)) / F.pow(F.log(F.lit(2.0)), 2)).cast("bigint")
    k = F.ceil(m.cast("double") * F.log(F.lit(2.0)) / nn).cast("int")
    return m, k


def false_positive_probability(m: Column, k: Column, inserted: Column) -> Column:
    """(1 - (1 - 1/m)^(k * inserted))^k."""
    md = m.cast("double")
    return F.pow(1 - F.pow(1 - 1 / md, k.cast("double") * inserted.cast("double")), k.cast("double"))


def estimated_keys(m: Column, k: Column, set_bits: Column) -> Column:
    """How many distinct keys set so many bits, on average: ln(1 - set_bits/m) / (k ln(1 - 1/m)); null for a full filter."""
    fill = set_bits.cast("double") / m
    return F.when(set_bits == 0, F.lit(0)).when(set_bits < m, F.round(F.log1p(-fill) / (k * F.log1p(-1 / m)))).cast("bigint")


def _bit(pos: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), (pos % 64).cast("int"))


def build_words(keys: DataFrame, key_col: str, shape: BloomShape) -> DataFrame:
    """Word table of a filter holding every ``key_col`` value (null read as '')."""
    pos = keys.select(F.explode_outer(bloom_positions(key_col, shape.m, shape.k)).alias("pos"))
    return (pos.groupBy(F.shiftright("pos", 6).alias("word_idx"))
            .agg(F.bit_or(_bit(F.col("pos"))).alias("bits")))


def words_from_positions(positions: DataFrame, pos_col: str = "pos", group_cols: tuple = ()) -> DataFrame:
    """Word table from a table of set bit positions."""
    return (positions.groupBy(*group_cols, F.shiftright(pos_col, 6).alias("word_idx"))
            .agg(F.bit_or(_bit(F.col(pos_col))).alias("bits")))


def merge_words(*tables: DataFrame) -> DataFrame:
    """OR several word tables of the same shape into one."""
    u = tables[0]
    for t in tables[1:]:
        u = u.unionByName(t)
    return u.groupBy("word_idx").agg(F.bit_or("bits").alias("bits"))


def set_bit_positions(words: DataFrame) -> DataFrame:
    """One row per set bit: ``bit_index``."""
    offs = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("bits", i) == 1)
    idx = F.transform(offs, lambda i: (F.col("word_idx") * 64 + i).cast("bigint"))
    return words.select(F.explode(idx).alias("bit_index"))


def set_bit_count(words: DataFrame) -> Column:
    """Aggregate expression: number of set bits of a word table."""
    return F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("bigint")


def dense_words(words: DataFrame, shape: BloomShape) -> Column:
    """Scalar subquery: the filter as a dense ``array<bigint>`` of ``ceil(m / 64)`` words."""
    spark = words.sparkSession
    full = (spark.range(0, shape.words).withColumnRenamed("id", "word_idx")
            .join(words, "word_idx", "left")
            .select("word_idx", F.coalesce(F.col("bits"), F.lit(0).cast("long")).alias("bits")))
    return full.select(F.transform(F.array_sort(F.collect_list(F.struct("word_idx", "bits"))),
                                   lambda x: x["bits"])).scalar()


def all_bits_set(dense: Column, positions: Column, k: int) -> Column:
    """True when each of the k positions in ``positions`` has its bit set in ``dense`` (unrolled)."""
    hit = F.lit(True)
    for j in range(k):
        p = F.element_at(positions, j + 1)
        word = F.element_at(dense, (F.shiftright(p, 6) + 1).cast("int"))
        hit = hit & (F.getbit(word, (p % 64).cast("int")) == 1)
    return hit


def probe(df: DataFrame, key_col: str, words: DataFrame, shape: BloomShape,
          hit_col: str = "hit", broadcast_max_words: int = BROADCAST_MAX_WORDS) -> DataFrame:
    """Add boolean ``hit_col``: true when all k bits of ``key_col`` (null read as '') are set.

    Small filters: each row's positions are hashed in place and tested against
    the dense word array, so the probed table is never shuffled. Large
    filters: distinct keys are exploded to their k words, joined to the word
    table by shuffle, reduced per key and joined back.
    """
    m, k = shape.m, shape.k
    if shape.words <= broadcast_max_words:
        out = df.withColumn("_pos", bloom_positions(key_col, m, k))
        return out.withColumn(hit_col, all_bits_set(dense_words(words, shape), F.col("_pos"), k)).drop("_pos")
    keyed = df.withColumn("_key", F.coalesce(F.col(key_col), F.lit("")))
    keys = keyed.select("_key").distinct()
    exploded = keys.select("_key", F.posexplode_outer(bloom_positions("_key", m, k)).alias("_j", "_p"))
    joined = exploded.join(words, F.shiftright(F.col("_p"), 6) == F.col("word_idx"), "left")
    per_key = (joined.groupBy("_key")
               .agg(F.min(F.coalesce(F.getbit("bits", (F.col("_p") % 64).cast("int")), F.lit(0))).alias("_all")))
    out = keyed.join(per_key, "_key", "left")
    return out.withColumn(hit_col, F.col("_all") == 1).drop("_key", "_all")


def artifact_row(spark: SparkSession, words: DataFrame, shape: BloomShape, fp_rate: float | Column,
                 inserted: Column | int | None) -> DataFrame:
    """The portable one-row form: size, hash_count, fp_rate, inserted, bit_array (m values 0/1).

    The artifact format keeps all ``m`` bits in one array, so its row is
    assembled in one task; its size is fixed by ``m``, not by the data.
    """
    all_words = spark.range(0, shape.words).withColumnRenamed("id", "word_idx")
    full = all_words.join(words, "word_idx", "left").select(
        "word_idx",
        F.transform(F.sequence(F.lit(0), F.lit(63)),
                    lambda i: F.getbit(F.coalesce(F.col("bits"), F.lit(0).cast("long")), i).cast("int")).alias("w"))
    arr = F.slice(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("word_idx", "w"))),
                                        lambda s: s["w"])), 1, shape.m)
    ins = inserted if isinstance(inserted, Column) else F.lit(inserted).cast("bigint")
    fp = fp_rate if isinstance(fp_rate, Column) else F.lit(float(fp_rate))
    return full.agg(arr.alias("bit_array")).select(
        F.lit(shape.m).cast("bigint").alias("size"), F.lit(shape.k).cast("int").alias("hash_count"),
        fp.cast("double").alias("fp_rate"), ins.cast("bigint").alias("inserted"), "bit_array")


def words_from_bit_array(filters: DataFrame, group_cols: tuple = ("filter_id",)) -> DataFrame:
    """Word tables of saved artifacts: ``(*group_cols, word_idx, bits)`` from ``bit_array``."""
    pos = (filters.select(*group_cols, F.posexplode("bit_array").alias("pos", "v"))
           .filter(F.col("v") == 1))
    return words_from_positions(pos, "pos", group_cols)
