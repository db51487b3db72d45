"""The adaptive serving cascade, decided once for each distinct key.

Sequentially: an edit whose key hits the filter is blocked; otherwise it is
emitted, as a bot when its score is above the threshold, and a bot's key is
added to the filter. A blocked edit's bits are all set already, so adding it
too would change nothing; hence the filter before edit ``e`` is the seed plus
the bits of every earlier edit scoring above the threshold, blocked or not.
So each bit is first set by the earliest such edit of any key that has it
(seed bits count as set from the start), and a key is blocked from the moment
on at which the last of its k bits is set.

Accounts repeat, so keys are hashed and looked up once each, whatever the
number of their edits and the size of the filter; one join on the key then
compares each edit with that moment.

Arrivals are ordered by ``seq``. Whole copies of a row share it; they are
collapsed and the first copy decides. Each further copy repeats that decision,
except that after a 'bot' the copy hits the bits just set and is blocked. Where
such rows differ (their derived keys do), a tiebreak column orders them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.functions.murmur import bloom_positions
from botwatch.operators.bloom import BloomShape, set_bit_positions

BLOCKED, BOT, HUMAN = "blocked", "bot", "human"
SEED_ORDER = -(2 ** 63)


def collapse_copies(edits: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct row with ``copies`` = how many rows repeat it (copies share ``seq``).

    Grouping by every column keeps the aggregation buffer a single counter,
    so it runs as a hash aggregate with map-side combine.
    """
    return edits.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def _digest(key: str) -> Column:
    """128 bits of the key's SHA-256: a key travels once for each of its bits, and long ones would weigh."""
    return F.substring(F.unhex(F.sha2(key, 256)), 1, 16)


def decide(edits: DataFrame, key_col: str, score_col: str, seed_words: DataFrame | None,
           shape: BloomShape, threshold: float = 0.2, carry: tuple = (),
           first_extra: tuple = (), tiebreak: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide every arrival; returns (decided arrivals, first-set bits).

    ``edits`` holds ``seq``, the key (null read as ''), the score and any ``carry`` columns.
    Arrivals are ordered by (``seq``, ``tiebreak``). Without a tiebreak, rows
    sharing ``seq`` must be whole copies: they are collapsed to one row with
    ``copies``, ``first_decision`` (the first copy) and ``copy_decision``
    (each further copy), to be expanded by ``expand_copies``. With a tiebreak
    (for example the interval rank, when copies differ in derived columns)
    every row is decided on its own, with ``copies`` = 1. The bit table has
    ``pos``, ``first_seq`` and the ``first_extra`` columns of the edit that first
    set the bit (null for seed bits).
    """
    cols = ["seq", key_col, score_col, *carry]
    if tiebreak is None:
        d = collapse_copies(edits.select(*cols), cols).withColumn("_turn", F.lit(0).cast("bigint"))
    else:
        d = edits.select(*cols, F.lit(1).cast("bigint").alias("copies"), F.col(tiebreak).cast("bigint").alias("_turn"))
    order = F.struct("seq", "_turn")
    d = d.withColumn("_key", F.coalesce(key_col, F.lit("")))

    # One row for each key: the edit that first puts it into the filter, if any does, and its bits.
    sets = F.when(F.col(score_col) > F.lit(threshold), order)
    keys = (d.groupBy("_key").agg(F.min(sets).alias("_set"), *[F.min_by(c, sets).alias(c) for c in first_extra])
            .withColumn("pos", bloom_positions("_key", shape.m, shape.k)).withColumn("_id", _digest("_key")))
    bits = keys.filter(F.col("_set").isNotNull()).select(F.explode("pos").alias("pos"), "_set", *first_extra)
    if seed_words is not None:
        bits = bits.unionByName(set_bit_positions(seed_words).select(
            F.col("bit_index").alias("pos"), F.struct(F.lit(SEED_ORDER).alias("seq"), F.lit(0).cast("bigint").alias("_turn")).alias("_set"),
            *[F.lit(None).alias(c) for c in first_extra]))
    first_set = bits.groupBy("pos").agg(F.min("_set").alias("_set"), *[F.min_by(c, "_set").alias(c) for c in first_extra])

    wanted = keys.select("_id", F.explode("pos").alias("pos")).join(first_set.select("pos", "_set"), "pos", "left")
    blocked_from = wanted.groupBy("_id").agg(F.when(F.count("_set") == F.count("*"), F.max("_set")).alias("_from"))
    d = (d.withColumn("_id", _digest("_key")).join(blocked_from, "_id")
         .withColumn("first_decision", F.when(F.col("_from") < order, F.lit(BLOCKED))
                     .when(F.col(score_col) > F.lit(threshold), F.lit(BOT)).otherwise(F.lit(HUMAN)))
         .withColumn("copy_decision", F.when(F.col("first_decision") == BOT, F.lit(BLOCKED)).otherwise(F.col("first_decision")))
         .drop("_id", "_key", "_turn", "_from"))
    return d, first_set.select("pos", F.col("_set.seq").alias("first_seq"), *first_extra)


def expand_copies(decided: DataFrame, cols: list[str]) -> DataFrame:
    """One row per original row: the first copy's decision, then the copies' decision."""
    decisions = F.concat(F.array("first_decision"),
                         F.array_repeat("copy_decision", (F.col("copies") - 1).cast("int")))
    return decided.select(*cols, F.explode(decisions).alias("decision"))


def cascade_decisions(edits: DataFrame, key_col: str, score_col: str, seed_words: DataFrame | None,
                      shape: BloomShape, threshold: float = 0.2, carry: tuple = (),
                      tiebreak: str | None = None) -> DataFrame:
    """Every input row with its ``decision`` in ('blocked', 'bot', 'human')."""
    d, _ = decide(edits, key_col, score_col, seed_words, shape, threshold, carry, tiebreak=tiebreak)
    return expand_copies(d, ["seq", key_col, score_col, *carry])


def batch_start(ts: Column, seconds: int = 5) -> Column:
    """Start of the epoch-aligned ``seconds`` window holding ``ts`` (integer microsecond arithmetic)."""
    width = F.lit(seconds * 1_000_000).cast("bigint")
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))
