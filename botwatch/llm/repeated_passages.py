"""Remove passages that occur in several documents, keeping the first occurrence.

Texts are cut into units: lines, and long lines again at words that their own
neighbourhood singles out (the smallest hash within ``REACH`` words on either side),
so a passage is cut alike wherever it stands in a line. A unit is normalised
(A-Z as a-z, white space as one space) and hashed. Of equal units anywhere, that of
the lowest document id, and then the first in the text, stays; the others are
removed, and their character offsets in the original text are kept.

Units of fewer than ``MIN_WORDS`` words repeat by chance, so they are compared together
with their neighbours: from each, across line ends, the shortest run of units with enough
words is taken in either direction. Lists, verse and tables are found that way. In scripts
without spaces each character is a word when texts are cut, and ``WORD_CHARS`` of them
count as one word.

Where a run overlaps an equal one before it, only what lies beyond that one is removed. Neighbouring repeats are joined.
Phrases recur by chance, so parts of lines go only if the joined stretch has ``LONG`` words or more; whole lines always go.

A line may occur in a third of all documents. Among the texts of one Arrow batch
only its first occurrence needs comparing with other batches; the rest are known to
go, and are spread over all partitions.

Null and empty texts have no units. Rows are told apart by id and text, so texts that share an id don't affect each
other. Of repeated rows (equal in both) one keeps its text and the others are emptied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.hashing import Words, character_offsets, run_hashes, unspaced, word_batches
from botwatch.llm.spans import replace_spans
from botwatch.llm.texts import read_documents, sent_if_small, small_batches, unused_name
from botwatch.session import materialize

REACH = 5
MIN_WORDS = 6
WORD_CHARS = 3
LONG = 30


def _cuts(hashes: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Indexes of the words of one text that begin a unit; ``line`` numbers each word's line."""
    new_line = np.flatnonzero(np.diff(line)) + 1
    if len(hashes) <= 2 * REACH:
        return np.concatenate(([0], new_line))
    inner = hashes[REACH:len(hashes) - REACH]
    least = np.lib.stride_tricks.sliding_window_view(hashes, 2 * REACH + 1).min(axis=1)
    within = line[2 * REACH:] == line[:len(line) - 2 * REACH]
    return np.unique(np.concatenate(([0], new_line, np.flatnonzero((inner == least) & within) + REACH)))


def _runs(sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The first unit and the one after the last of each shortest run of size ``least`` that begins or ends with some unit."""
    sums = np.concatenate(([0], np.cumsum(sizes)))
    stop = np.searchsorted(sums, sums[:-1] + least)
    first = np.searchsorted(sums, sums[1:] - least, side="right") - 1
    places = np.arange(len(sizes))
    onward, back = stop <= len(sizes), first >= 0
    runs = np.unique(np.concatenate((places[onward] * len(sums) + stop[onward], first[back] * len(sums) + places[back] + 1)))
    return runs // len(sums), runs % len(sums)


def _units(words: Words, row: int) -> tuple[np.ndarray, ...]:
    """(hash, start, end, first word, word after the last, begins a line, ends a line) of the long units and the runs of
    short ones of text ``row``; start and end in characters."""
    a, b = words.first[row], words.first[row + 1]
    if a == b:
        return (np.zeros(0, dtype=np.uint64), *(np.zeros(0, dtype=np.int64),) * 4, *(np.zeros(0, dtype=bool),) * 2)
    hashes = words.hash[a:b]
    begin, end = words.bounds[row], words.bounds[row + 1]
    line = np.searchsorted(np.flatnonzero(words.data[begin:end] == 10) + begin, words.start[a:b])
    cuts = _cuts(hashes, line)
    sizes = np.where(unspaced(words.data[begin:end])[words.start[a:b] - begin], 1, WORD_CHARS)
    first, stop = _runs(np.add.reduceat(sizes, cuts), MIN_WORDS * WORD_CHARS)
    first, stop = cuts[first], np.append(cuts, b - a)[stop]
    starts, ends = np.split(character_offsets(words, row, np.concatenate((words.start[a + first], words.end[a + stop - 1]))), 2)
    edge = np.concatenate(([True], line[1:] != line[:-1], [True]))
    return run_hashes(hashes, first, stop), starts, ends, first, stop, edge[first], edge[stop]


SPAN = "start long, end long, first_word long, last_word long, opens boolean, closes boolean"


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``digest``, ``key``, ``id``, the fields of ``SPAN`` and ``again`` (an earlier one is in the same batch)."""
    for batch in batches:
        keys, ids, texts = batch.columns
        for first, stop, words in word_batches(texts, by_character=True):
            found = [_units(words, row) for row in range(stop - first)]
            digests, starts, ends, *rest = (np.concatenate(x) for x in zip(*found, strict=True))
            owner = np.repeat(np.arange(first, stop), [len(x[0]) for x in found])
            own, key = ids.take(pa.array(owner)), keys.to_numpy()[owner]
            rank = pc.rank(own, "ascending", null_placement="at_end", tiebreaker="dense").to_numpy()
            order = np.lexsort((starts, key, rank, digests))
            head = np.maximum.accumulate(np.where(np.append(True, digests[order][1:] != digests[order][:-1]), np.arange(len(order)), 0)) if len(order) else order
            again = np.zeros(len(digests), dtype=bool)
            again[order] = (key[order] != key[order[head]]) | (starts[order] != starts[order[head]])
            before, after = order[:-1], order[1:]
            overlaps = again[after] & (digests[after] == digests[before]) & (owner[after] == owner[before]) & (starts[after] < ends[before])
            starts[after[overlaps]] = ends[before[overlaps]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests.view(np.int64)), pa.array(key), own, pa.array(starts), pa.array(ends), *map(pa.array, rest), pa.array(again)],
                names=["digest", "key", "id", "start", "end", "first_word", "last_word", "opens", "closes", "again"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key`` (a hash of id and text), ``id`` and the place of each long unit or run of short ones that is not the first of its kind."""
    small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    units = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(
        _passages, f"digest long, key long, id {kind}, {SPAN}, again boolean")
    same = Window.partitionBy("digest", F.when(F.col("again"), F.xxhash64("key", "start")))
    first = F.rank().over(same.orderBy(F.col("id").asc_nulls_last(), "key", "start")) == 1
    return units.withColumn("first", first).filter("again OR NOT first").drop("digest", "again", "first").distinct()


def passage_spans(passages: DataFrame) -> DataFrame:
    """One row for each text: its repeated passages as joined ``spans``, ordered by start; texts without any are left out."""
    def joined(spans, unit):
        last = F.element_at(spans, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], unit["end"]).alias("end"), last["first_word"].alias("first_word"),
                         F.greatest(last["last_word"], unit["last_word"]).alias("last_word"), last["opens"].alias("opens"),
                         F.when(unit["end"] >= last["end"], unit["closes"]).otherwise(last["closes"]).alias("closes"))
        touches = (F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end"] + 1 >= unit["start"])
        return F.when(touches, F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(grown))).otherwise(
            F.concat(spans, F.array(unit)))

    found = F.array_sort(F.collect_list(F.struct("start", "end", "first_word", "last_word", "opens", "closes")))
    spans = passages.groupBy("key", "id").agg(found.alias("units")).select("key", "id", F.aggregate("units", F.slice("units", 1, 0), joined).alias("spans"))
    removed = F.filter("spans", lambda s: (s["opens"] & s["closes"]) | (s["last_word"] - s["first_word"] >= LONG))
    return spans.select("key", "id", F.transform(removed, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("spans")).filter(
        F.size("spans") > 0)


def without_passages(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the spans cut out of their texts, and repeated rows emptied but for one."""
    key, own, cut, turn, kept = (unused_name(docs, name) for name in ("key", "own", "spans", "turn", "kept"))
    keyed = docs.withColumn(key, F.xxhash64(id_col, text_col))
    copies = materialize(keyed.filter(F.col(text_col).isNotNull()).groupBy(key).agg(F.count("*").alias(turn)).filter(F.col(turn) > 1).select(key))
    single = keyed.join(sent_if_small(copies), key, "left_anti")
    repeated = materialize(keyed.join(sent_if_small(copies), key, "left_semi")).withColumn(turn, F.monotonically_increasing_id())
    least = repeated.groupBy(key).agg(F.min(turn).alias(kept))
    repeated = repeated.join(least, key).withColumn(text_col, F.when(F.col(turn) == F.col(kept), F.col(text_col)).otherwise(""))
    joined = single.unionByName(repeated.select(single.columns)).join(
        spans.select(F.col("key").alias(own), F.col("spans").alias(cut)), F.col(key) == F.col(own), "left")
    return joined.withColumn(text_col, F.when(F.col(cut).isNull() | (F.col(text_col) == ""), F.col(text_col)).otherwise(
        replace_spans(F.col(text_col), F.col(cut)))).select(*docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with passages that occur elsewhere earlier, and where these stand.

    Documents without any are left out.
    """
    spans = passage_spans(repeated_passages(read_documents(spark, folder)))
    chars = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return spans.select(F.col("id").alias("doc_id"), F.size("spans").cast("long").alias("n_passages"), chars.alias("n_chars_removed"), "spans")
