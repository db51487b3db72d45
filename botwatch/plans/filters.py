"""Bloom-filter jobs over the archive: sizing, building, probing, saved artifacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions import comment_keywords, edit_size, signature
from botwatch.functions.murmur import murmur3_hashes, positions_from_hashes
from botwatch.operators.bloom import (BloomShape, all_bits_set, artifact_row, bloom_shape, bloom_shape_columns,
                                      build_words, dense_words, estimated_keys, false_positive_probability, merge_words, probe,
                                      set_bit_count, set_bit_positions, words_from_bit_array)
from botwatch.operators.intervals import title_interval
from botwatch.operators.metrics import one_row
from botwatch.plans.common import bot_filter_row
from botwatch.sources.artifacts import read_artifact, write_artifact
from botwatch.sources.tables import known_bots, read_table, read_valid_edits
from botwatch.session import materialize, work_dir

DEFAULT_FP_RATE = 0.1
DEFAULT_FILTER_ID = 1002


def _count(df: DataFrame) -> int:
    return int(df.count())


def known_bot_filter(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE):
    """(known-bot names, their count, filter shape, word table) for the archive's bots."""
    bots = known_bots(read_valid_edits(spark, folder))
    n = _count(bots)
    shape = bloom_shape(n, p)
    return bots, n, shape, build_words(bots, "username", shape)


def bloom_sizing(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """Filter size m and hash count k for the archive's known bots at false-positive rate p."""
    bots = known_bots(read_valid_edits(spark, folder))
    c = bots.agg(F.greatest(F.count(F.lit(1)), F.lit(1)).cast("bigint").alias("n"))
    m, k = bloom_shape_columns(F.col("n"), p)
    return c.select("n", m.alias("m"), k.alias("k"))


BLOOM_SIZING_SQL = """
WITH b AS (SELECT greatest(count(DISTINCT username), 1) AS n FROM wiki_edits
           WHERE is_bot AND epoch_s IS NOT NULL AND username IS NOT NULL),
s AS (SELECT n, CAST(ceil(-n * ln(0.1) / (ln(2) * ln(2))) AS BIGINT) AS m FROM b)
SELECT n, m, CAST(ceil(m * ln(2) / n) AS INT) AS k FROM s
"""


def bloom_build(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """Bits set by the filter of the archive's known bots, one row per set bit."""
    _, _, _, words = known_bot_filter(spark, folder, p)
    return set_bit_positions(words)


def bloom_probe(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """Every distinct account name of the archive (null as '') tested against the known-bot filter."""
    _, _, shape, words = known_bot_filter(spark, folder, p)
    names = (read_table(spark, folder, "wiki_edits")
             .select(F.coalesce("username", F.lit("")).alias("username")).distinct())
    return probe(names, "username", words, shape).select("username", "hit")


def bloom_stats(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """Insert count, set bits and expected false-positive probability after adding every bot edit."""
    edits = read_valid_edits(spark, folder)
    _, _, shape, words = known_bot_filter(spark, folder, p)
    adds = edits.filter(F.col("is_bot") & F.col("username").isNotNull())
    stats = one_row((adds, {"inserted": F.count(F.lit(1)).cast("bigint")}),
                    (words, {"set_bits": set_bit_count(words)}))
    m, k = F.lit(shape.m).cast("bigint"), F.lit(shape.k).cast("int")
    return stats.select(
        m.alias("size"), k.alias("hash_count"), "inserted", "set_bits",
        false_positive_probability(m, k, F.col("inserted")).alias("fp_probability"))


def saved_filter(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID):
    """(shape, word table, saved row) of one ``bot_filters`` artifact; only m and k reach the driver."""
    row = bot_filter_row(spark, folder, filter_id)
    meta = row.select("size", "hash_count").collect()
    if not meta:
        raise ValueError(f"no saved filter with filter_id {filter_id}")
    shape = BloomShape(int(meta[0]["size"]), int(meta[0]["hash_count"]))
    words = words_from_bit_array(row, ()).select("word_idx", "bits")
    return shape, words, row


def drop_known_bots(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID) -> DataFrame:
    """Valid edits whose account does not hit the saved filter; only hitting edits are dropped."""
    shape, words, _ = saved_filter(spark, folder, filter_id)
    e = read_valid_edits(spark, folder).select("seq", "username")
    return probe(e, "username", words, shape).filter(~F.col("hit")).select("seq", "username")


def signed_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid edits with their title interval and user-free ``signature``."""
    return with_signatures(read_valid_edits(spark, folder))


def with_signatures(edits: DataFrame, rank_col: str | None = None) -> DataFrame:
    """Edits with title interval and ``signature``; keywords are taken first, so that comments needn't be shuffled."""
    e = edits.withColumn("_keywords", comment_keywords("comment")).withColumn("_size", edit_size())
    e = title_interval(e, rank_col=rank_col)
    return e.withColumn("signature", signature("time_interval", "_keywords", "title", "_size")).drop("_keywords", "_size")


def signature_bloom(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """Filter of bot-edit signatures; every valid edit flagged by whether its signature hits."""
    e = materialize(signed_edits(spark, folder).select("seq", "signature", "is_bot"))
    keys = e.filter(F.col("is_bot")).select("signature")
    shape = bloom_shape(_count(keys.select(F.unhex("signature")).distinct()), p)
    words = build_words(keys, "signature", shape)
    return probe(e, "signature", words, shape).select("seq", "signature", "hit")


def merge_bloom_filters(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID) -> DataFrame:
    """OR a saved filter with a new build of the archive's known bots in the same m and k."""
    shape, saved_words, row = saved_filter(spark, folder, filter_id)
    bots = known_bots(read_valid_edits(spark, folder))
    merged = merge_words(saved_words, build_words(bots, "username", shape))
    art = artifact_row(spark, merged, shape, F.lit(0.0), None)
    meta = one_row((row, {"saved_rate": F.first("fp_rate"),
                          "saved": F.coalesce(F.first("inserted"), F.lit(0)).cast("bigint")}),
                   (bots, {"new": F.count(F.lit(1)).cast("bigint")}),
                   (art, {"bit_array_": F.first("bit_array")}))
    return meta.select(
        F.lit(shape.m).cast("bigint").alias("size"), F.lit(shape.k).cast("int").alias("hash_count"),
        F.col("saved_rate").cast("double").alias("fp_rate"),
        (F.col("saved") + F.col("new")).cast("bigint").alias("inserted"), F.col("bit_array_").alias("bit_array"))


def _filter_meta(spark: SparkSession, folder: str) -> list:
    f = read_table(spark, folder, "bot_filters")
    return f.select("filter_id", "size", "hash_count").orderBy("filter_id").collect()


def probe_saved_filters(spark: SparkSession, folder: str, names: DataFrame, key_col: str = "username") -> DataFrame:
    """Probe every saved filter with every row of ``names``: ``filter_id``, the input columns, ``hit``.

    Each key is hashed once with the largest seed count of any filter; every
    filter then takes its own first k hashes modulo its own m. Only the
    filters' sizes reach the driver; each filter's bits travel as a dense literal.
    """
    filters = read_table(spark, folder, "bot_filters")
    meta = _filter_meta(spark, folder)
    kmax = max([int(r["hash_count"]) for r in meta] or [1])
    hashed = names.withColumn("_h", murmur3_hashes(key_col, kmax)).repartition(key_col)
    out = None
    for r in meta:
        shape = BloomShape(int(r["size"]), int(r["hash_count"]))
        words = words_from_bit_array(filters.filter(F.col("filter_id") == r["filter_id"]), ())
        pos = positions_from_hashes(F.slice("_h", 1, shape.k), shape.m)
        one = hashed.select(F.lit(r["filter_id"]).cast("bigint").alias("filter_id"), *names.columns,
                            all_bits_set(dense_words(words, shape), pos, shape.k).alias("hit"))
        out = one if out is None else out.unionByName(one)
    if out is None:
        none = names.filter(F.lit(False))
        return none.select(F.lit(None).cast("bigint").alias("filter_id"), *names.columns, F.lit(None).cast("boolean").alias("hit"))
    return out


def import_filter_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved filter tested against every distinct account of the archive (null as '')."""
    names = (read_table(spark, folder, "wiki_edits")
             .select(F.coalesce("username", F.lit("")).alias("username")).distinct())
    return probe_saved_filters(spark, folder, names).select("filter_id", "username", "hit")


def filter_fp_vs_theory(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved filter: observed false-positive rate on human accounts against the predicted rate."""
    edits = read_valid_edits(spark, folder)
    bots = known_bots(edits).withColumn("is_known_bot", F.lit(True))
    humans = (edits.filter(F.col("username").isNotNull()).select("username").distinct()
              .join(bots.select("username"), "username", "left_anti").withColumn("is_known_bot", F.lit(False)))
    hits = probe_saved_filters(spark, folder, bots.unionByName(humans))
    counts = hits.groupBy("filter_id").agg(
        F.count_if(F.col("hit") & F.col("is_known_bot")).cast("bigint").alias("bots_hit"),
        F.count_if(F.col("is_known_bot")).cast("bigint").alias("bots"),
        F.count_if(F.col("hit") & ~F.col("is_known_bot")).cast("bigint").alias("humans_hit"),
        F.count_if(~F.col("is_known_bot")).cast("bigint").alias("humans"))
    meta = read_table(spark, folder, "bot_filters").select("filter_id", "size", "hash_count", "inserted")
    return meta.join(counts, "filter_id", "left").fillna(0, ["bots_hit", "bots", "humans_hit", "humans"]).select(
        "filter_id",
        false_positive_probability(F.col("size"), F.col("hash_count"), F.col("inserted")).alias("predicted_fp"),
        "bots_hit", "bots", "humans_hit", "humans",
        F.try_divide(F.col("humans_hit").cast("double"), F.col("humans").cast("double")).alias("observed_fp"))


def filter_contents(spark: SparkSession, folder: str) -> DataFrame:
    """What each saved filter holds: its saved insert count, the keys its set bits stand for, and the archive's bots that hit.

    Filters saved without a count still get the estimate. Where it is far above ``bots_hit``, the filter holds accounts
    that the archive doesn't know as bots.
    """
    bots = probe_saved_filters(spark, folder, known_bots(read_valid_edits(spark, folder)))
    hits = bots.groupBy("filter_id").agg(F.count_if("hit").alias("bots_hit"))
    set_bits = F.aggregate("bit_array", F.lit(0).cast("bigint"), lambda n, bit: n + bit)
    saved = read_table(spark, folder, "bot_filters").withColumn("set_bits", set_bits)
    return saved.join(hits, "filter_id", "left").fillna(0, ["bots_hit"]).select(
        "filter_id", F.col("inserted").cast("bigint").alias("inserted"), "set_bits",
        estimated_keys(F.col("size"), F.col("hash_count"), F.col("set_bits")).alias("estimated_keys"), "bots_hit")


def export_filter_artifact(spark: SparkSession, folder: str, p: float = DEFAULT_FP_RATE,
                           path: str | None = None) -> DataFrame:
    """Build the known-bot filter, save it as a JSON artifact with its insert count, read it back."""
    _, n, shape, words = known_bot_filter(spark, folder, p)
    art = artifact_row(spark, words, shape, p, n)
    target = path or work_dir(spark, "filter-artifact")
    write_artifact(art, target)
    return read_artifact(spark, target)


def bloom_error_report(spark: SparkSession, folder: str, filter_id: int = DEFAULT_FILTER_ID) -> DataFrame:
    """A saved filter measured on the archive: bot edits caught, human edits caught, false-positive rate."""
    shape, words, _ = saved_filter(spark, folder, filter_id)
    e = probe(read_valid_edits(spark, folder).select("username", "is_bot"), "username", words, shape)
    hit, bot = F.col("hit"), F.col("is_bot")
    c = e.agg(F.count_if(hit & bot).cast("bigint").alias("tp"), F.count_if(hit & ~bot).cast("bigint").alias("fp"),
              F.count_if(bot).cast("bigint").alias("bot_edits"), F.count_if(~bot).cast("bigint").alias("human_edits"))
    return c.withColumn("fp_rate", F.coalesce(F.try_divide(F.col("fp").cast("double"),
                                                           F.col("human_edits").cast("double")), F.lit(0.0)))
