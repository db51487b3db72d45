"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a fixed random order. A document's
virtual finish time is the number of its source's tokens up to and including
it, divided by the source's target. Read in the order of finish times, all
sources advance together, each in proportion to its target, so any prefix of
the mix is near the target weights. Time 1 is where the budget is spent: what a
source would deliver later is cut off, within a document if need be.

A target may exceed what a source has; the source is then read again from its
start, up to ``max_passes`` times, and each reading has a finish time of its own. What a source can't deliver even so goes to
the others by weight.

A source may hold a third of all rows, so no task sees a whole source: its
documents fall into slices of the random order, running totals are kept over
the slices' sums, and each slice is summed up on its own.

Documents without tokens (null or empty texts) have size 0 and deliver nothing.
A null source is a source like any other. Repeated rows are queued one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.texts import WORD, read_documents, unused_name
from botwatch.session import materialize

MAX_PASSES = 3
SLICES = 16_384


def cyclic_weights(sources: DataFrame, source_col: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, for the distinct sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last()))
    return sources.select(source_col).distinct().withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``, one for each source.

    Targets share the total size by weight, but none exceeds ``max_passes`` times its source's size;
    the excess is shared among the rest. Sources reach that limit in the order of limit over weight,
    so one pass of running sums in this order finds those that do.
    """
    order = Window.orderBy(F.try_divide("limit", "weight").asc_nulls_first(), "limit", "weight")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limited = (sizes.withColumn("limit", F.col("source_size").cast("double") * max_passes)
               .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
               .withColumn("share", F.coalesce(F.try_divide("left", F.sum("weight").over(after)), F.lit(0.0)))
               .withColumn("full", F.col("share") * F.col("weight") >= F.col("limit"))
               .withColumn("place", F.row_number().over(order)))
    level = F.min_by(F.when(~F.col("full"), F.col("share")), F.when(~F.col("full"), F.col("place"))).over(everything)
    return (limited.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")))
            .drop("limit", "left", "share", "full", "place"))


def fair_mix(docs: DataFrame, weights: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
             max_passes: int = MAX_PASSES, seed: int = 0, out_col: str = "mix") -> DataFrame:
    """``docs`` with a struct ``out_col``: ``size``, ``source_size``, ``target``, ``taken`` and ``finish``.

    ``weights`` has a row (``source_col``, ``weight``) for each source. ``taken`` is the number of tokens that
    the mix takes from the document, repeats counted; ``finish`` is its virtual finish time in the first pass.
    Equal inputs give equal mixes.
    """
    own = [c for c, kind in docs.dtypes if "map<" not in kind and kind != "variant"]
    turn = F.xxhash64(F.lit(seed), F.col(id_col))
    queued = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), size.cast("long").alias("size"), turn.alias("turn"),
        F.xxhash64(*own).alias("tie"), F.pmod(F.shiftrightunsigned(turn, 40), F.lit(SLICES)).alias("slice"))
    slices = queued.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
        .join(weights.select(F.col(source_col).alias("of"), "weight"), F.col("source").eqNullSafe(F.col("of"))).drop("of"),
        max_passes).select(F.col("source").alias("of"), "source_size", "target")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slices.withColumn("start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
              .join(targets, F.col("source").eqNullSafe(F.col("of")))
              .select("of", F.col("slice").alias("of_slice"), "start", "source_size", "target"))
    in_slice = (Window.partitionBy("source", "slice").orderBy("turn", "tie")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (queued.withColumn("through", F.sum("size").over(in_slice))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("of_slice")))
              .withColumn("through", F.col("through") + F.col("start")))
    taken = F.lit(0).cast("long")
    for one in range(max_passes):
        left = F.round("target").cast("long") - one * F.col("source_size") - (F.col("through") - F.col("size"))
        taken = taken + F.greatest(F.lit(0), F.least(left, F.col("size")))
    return placed.select("row.*", F.struct(
        "size", "source_size", "target", taken.alias("taken"),
        F.try_divide(F.col("through"), "target").alias("finish")).alias(out_col))


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def readings(mix: Column, max_passes: int = MAX_PASSES) -> Column:
    """When the mix reads a document, and how many of its words: an array of (``finish``, ``words``), one for each pass.

    Every reading takes the whole document, but for the last one, which ends with the source's target at time 1.
    """
    done = F.filter(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda i: mix["taken"] > i * mix["size"])
    return F.transform(done, lambda i: F.struct(
        F.least(mix["finish"] + i * F.try_divide(mix["source_size"], mix["target"]), F.lit(1.0)).alias("finish"),
        F.least(mix["size"], mix["taken"] - i * mix["size"]).alias("words")))


def training_order(mixed: DataFrame, readings_col: str = "readings") -> DataFrame:
    """One row for each reading of ``mixed_documents``, in order of ``finish``, with the number of its ``words``.

    Any prefix is near the target weights, also where a source is read more than once.
    """
    return mixed.select("*", F.inline(readings_col)).drop(readings_col).orderBy("finish")


def mixed_documents(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents that the mix takes, in the order of their first reading.

    Adds ``taken`` (words taken, repeats counted) and ``readings``, which ``training_order`` turns into rows.
    """
    name, taken, times = unused_name(docs, "mix"), unused_name(docs, "taken"), unused_name(docs, "readings")
    mixed = fair_mix(docs, cyclic_weights(docs, source_col), word_count(F.col(text_col)), source_col=source_col, out_col=name)
    return (mixed.filter(F.col(f"{name}.taken") > 0).orderBy(f"{name}.finish")
            .select(*docs.columns, F.col(f"{name}.taken").alias(taken), readings(F.col(name)).alias(times)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, in the order of the mix.

    Sources weigh 1, 2, 3, repeating, by name. The mix is as large as all documents together and
    reads no document more than three times.
    """
    docs = materialize(read_documents(spark, folder).select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")))
    return (fair_mix(docs, cyclic_weights(docs), F.col("size")).orderBy("mix.finish", "doc_id")
            .select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.finish"))
