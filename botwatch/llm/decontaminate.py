"""Find benchmark passages in documents with one Aho-Corasick automaton.

The benchmark's texts become windows of ``window`` consecutive words (a shorter
text is one window of its own). The automaton holds all windows, and each
document is read through it once, in the executors, without a shuffle. The
words found are mapped back to character offsets of the original text.

The windows are sent to the executors in blocks of a checked size. A benchmark
that fits one block, as usual, takes one scan; a larger one takes a scan for
each block, each adding to what the last has found.

Nulls, empty texts and texts without words hold no window and match none.
Repeated benchmark rows count once; a window of an item without an id still
counts as a hit, but adds no item. Repeated documents are judged one by one.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botwatch.llm.texts import code_points_before, lower_ascii, read_documents, small_batches, unused_name, utf8_slices
from botwatch.sources.tables import read_table

WINDOW_WORDS = 10

#: Bytes of windows in one automaton; it takes about 50 times as much memory in each Python worker.
BLOCK_BYTES = 4_000_000

#: Letters, digits and everything beyond ASCII make up words.
BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                  for b in range(256))

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("words", T.ArrayType(T.IntegerType())),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
])
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("words", pa.list_(pa.int32())), ("spans", pa.list_(pa.list_(pa.int32())))])


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of the items' words (``window``) with the ids of its items (``items``)."""
    words = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(BENCHMARK_WORD), F.lit(0))
    cut = (items.select(F.col(id_col).cast("string").alias("id"), words.alias("words"))
           .filter(F.size("words") > 0)
           .withColumn("at", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))))
           .select("id", F.array_join(F.slice("words", F.col("at"), window), " ").alias("window")))
    return cut.groupBy("window").agg(F.collect_set("id").alias("items"))


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "item_id", item_text_col: str = "text",
                   text_col: str = "text", window: int = WINDOW_WORDS, out_col: str = "found",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct ``out_col``: ``n_words``, ``n_hit`` (words inside a benchmark window),
    ``items`` (ids with a window here), ``words`` (positions hit) and ``spans`` ([start, end) in characters)."""
    spark = docs.sparkSession
    small_batches(spark)
    windows = benchmark_windows(items, id_col, item_text_col, window)
    size = windows.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = F.lit(None).cast(FOUND)
    for block in range(blocks):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block) if blocks > 1 else windows
        sent = spark.sparkContext.broadcast([(r["window"], r["items"]) for r in part.toLocalIterator()])
        docs = docs.withColumn(out_col, _scanner(sent)(F.col(text_col), found))
        found = F.col(out_col)
    return docs


def _automaton(windows: list[tuple[str, list[str]]]) -> ahocorasick.Automaton:
    """All windows, each between single spaces; UTF-8 bytes stand for characters."""
    found = ahocorasick.Automaton()
    for text, ids in windows:
        key = f" {text} ".encode().decode("latin-1")
        found.add_word(key, (text.count(" ") + 1, ids))
    if len(found):
        found.make_automaton()
    return found


def _scanner(sent):
    built: list[ahocorasick.Automaton] = []  # one for each Python worker

    @F.arrow_udf(FOUND)
    def scan(text: pa.Array, before: pa.Array) -> pa.Array:
        if not built:
            built.append(_automaton(sent.value))
        rows = (_scan(built[0], t, b) for t, b in zip(utf8_slices(text), before.to_pylist(), strict=True))
        return pa.array(rows, type=_FOUND_ARROW)

    return scan


def _scan(automaton: ahocorasick.Automaton, text: bytes | None, before: dict | None) -> dict:
    plain = (text or b"").translate(_TO_WORDS)
    words = plain.split()
    hit, items = set(), set()
    if words and len(automaton):
        line = f" {b' '.join(words).decode('latin-1')} "
        seen = at = 0
        for end, (length, ids) in automaton.iter(line):
            seen += line.count(" ", at, end + 1)
            at = end + 1
            hit.update(range(seen - 1 - length, seen - 1))
            items.update(ids)
    if before:
        hit.update(before["words"])
        items.update(before["items"])
    places = sorted(hit)
    return {"n_words": len(words), "n_hit": len(places), "items": sorted(items), "words": places,
            "spans": _spans(text, plain, places) if places else []}


def _spans(text: bytes, plain: bytes, places: list[int]) -> list[list[int]]:
    """Character offsets, in the original text, of each run of consecutive words."""
    bounds = [m.span() for m in re.finditer(rb"[^ ]+", plain)]
    runs = np.split(np.array(places), np.flatnonzero(np.diff(places) != 1) + 1)
    edges = code_points_before(text, [o for r in runs for o in (bounds[r[0]][0], bounds[r[-1]][1])])
    return [list(x) for x in zip(edges[::2], edges[1::2], strict=True)]


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    name = unused_name(docs, "found")
    return benchmark_hits(docs, items, text_col=text_col, out_col=name).filter(F.col(f"{name}.n_hit") == 0).drop(name)


def _joined_sha(ids: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(ids), ",").cast("binary"), 256)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words lie in benchmark passages, and of which items.

    ``items_sha256`` is the SHA-256 of the matching item ids, sorted as text and comma-joined;
    ``spans`` holds the passages' character offsets.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        _joined_sha(F.col("found.items")).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans")
