"""How the sources of each language differ in their words, and which words set a source apart.

1. *Count.* One byte table lower-cases A-Z and blanks whatever separates words, so that a text is cut into its terms in
   two steps on bytes. A counter for each document gives occurrences, and the number of documents that hold a term.
   Tasks add these up before Spark does, by language, source and term.
2. *Keep* the terms that enough documents of a language hold (``MIN_DOCUMENTS``); each becomes one row with its counts
   by source.
3. *Smooth.* A term's share in a source, in billionths, is ``1 + floor(10^9 * (count + 2) / (N + 2 V))``, for ``N``
   occurrences of the ``V`` kept terms. The same holds for the whole language.
4. *Compare.* Shares ``p`` and ``q`` differ by ``floor((p - q)^2 / (p + q))``. Summed over all terms, that is the distance
   of two sources; for a source against its language, it ranks the terms that are typical of it.

All numbers are whole, so results don't depend on the order of sums. Null texts, languages and sources count as ''. A
source without terms still takes part; with no kept terms all distances are 0. Repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.texts import BROADCAST_ROWS, read_documents
from botwatch.session import materialize

MIN_DOCUMENTS = 10
TOP_TERMS = 10
WHOLE = 1_000_000_000

#: Distinct terms that a task adds up before it passes them on.
HELD_TERMS = 300_000

#: Letters and all bytes of non-ASCII characters stay, A-Z as a-z; the rest separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents by language, source and term, added up over as many texts as fit."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, documents) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(times), pa.string()), pa.array([source] * len(times), pa.string()), pa.array(list(times), pa.binary()).cast(pa.string()),
                 pa.array(times.values(), pa.int64()), pa.array([documents[term] for term in times], pa.int64())],
                names=["lang", "source", "term", "times", "documents"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            times, documents = held.setdefault((lang, source), (Counter(), Counter()))
            found = Counter(terms(text))
            documents.update(found.keys())
            for term, n in found.items():
                times[term] += n
        if sum(len(times) for times, _ in held.values()) >= HELD_TERMS:
            yield from rows()
    yield from rows()


def kept_terms(docs: DataFrame, text_col: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang``, ``term``, ``total`` and ``times`` (source to occurrences) for each term that enough documents hold."""
    counted = docs.select("lang", "source", F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).mapInArrow(
        _term_counts, "lang string, source string, term string, times long, documents long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("times").alias("total"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "times")).alias("times"))
            .filter(F.col("documents") >= min_documents).select("lang", "term", "total", F.map_from_entries("times").alias("times")))


def share(times: Column, occurrences: Column, n_terms: Column) -> Column:
    """The smoothed share in billionths; exact for any count."""
    part = F.lit(WHOLE).cast("decimal(10,0)") * (times + 2).cast("decimal(20,0)")
    return F.call_function("div", part, (occurrences + 2 * n_terms).cast("decimal(20,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    """How far two shares are apart, weighted by their size."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The differences of every two sources (by number), summed over the terms of a batch."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            rows = np.flatnonzero(langs.indices.to_numpy() == i)
            shares = batch.column(1).take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
            for a in range(shares.shape[1] - 1):
                p, q = shares[:, a:a + 1], shares[:, a + 1:]
                values = ((p - q) ** 2 // (p + q)).sum(axis=0)
                n = len(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array(np.full(n, a)), pa.array(np.arange(a + 1, a + 1 + n)), pa.array(values)],
                    names=["lang", "low", "high", "value"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first, then by item).

    In part ``pair``, ``item`` is each other source of the language and ``value`` its distance. In part ``term``, it is
    one of the ``top`` terms that the source uses more than its language does.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))),
                       F.col(text_col).alias("text"))
    kept = materialize(kept_terms(docs, "text", min_documents))
    occurrences = kept.select("lang", F.explode("times").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = (docs.select("lang", "source").distinct().join(occurrences, ["lang", "source"], "left")
               .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources")))
    totals = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("occurrences"))
    langs = materialize(sources.join(totals, "lang", "left"))
    n_sources = langs.agg(F.sum(F.size("sources"))).first()[0] or 0

    each = F.transform("sources", lambda s: share(F.coalesce(F.try_element_at("times", s["source"]), F.lit(0)), s["n"], F.col("n_terms")))
    shares = kept.join(F.broadcast(langs) if n_sources <= BROADCAST_ROWS else langs, "lang").select(
        "lang", "term", "times", "sources", share(F.col("total"), F.col("occurrences"), F.col("n_terms")).alias("q"), each.alias("shares"))

    sums = shares.select("lang", "shares").mapInArrow(_distances, "lang string, low long, high long, value long")
    sums = sums.groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))
    first = langs.select("lang", "sources", F.posexplode("sources").alias("a", "one"))
    pairs = first.select("lang", "a", F.col("one.source").alias("source"), F.posexplode("sources").alias("b", "other")).filter("a <> b")
    pairs = (pairs.withColumns({"low": F.least("a", "b").cast("long"), "high": F.greatest("a", "b").cast("long")}).join(sums, ["lang", "low", "high"], "left")
             .select("lang", "source", F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))

    typical = (shares.select("lang", "term", "times", "q", F.explode(F.arrays_zip(F.col("sources.source").alias("source"), F.col("shares").alias("p"))).alias("s"))
               .filter(F.try_element_at("times", "s.source").isNotNull() & (F.col("s.p") > F.col("q")))
               .select("lang", "s.source", F.col("term").alias("item"), difference(F.col("s.p"), F.col("q")).alias("value")))
    return _ranked(pairs, "pair").unionByName(_ranked(typical, "term").filter(F.col("rank") <= top))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of all documents, and the terms typical of each source."""
    return source_divergence(read_documents(spark, folder))
