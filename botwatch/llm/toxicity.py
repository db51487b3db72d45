"""Score texts for toxicity with two class-conditional Kneser-Ney models.

Words of toxic and of ordinary labelled documents train one character n-gram
model each. Both back off to the same lower-order counts, taken from all labelled
words together, so a rare expression says little about its class while unseen
forms of a toxic word still resemble those seen. A word's evidence is how much
likelier the toxic model finds it, beyond a margin that ordinary words stay
under; a document's is the mean over its words.

One model scores all documents, so equal texts score alike whatever their ids. Folds
only serve to choose the point where evidence counts as toxic: there, labelled documents
are scored by a model that has not seen their fold. The labels are sampled down to
``MAX_LABELS`` rows if there are more, which bounds the model; every n-gram of their words
is counted.

Null and empty texts, and those without letters, score 0. Null labels are left
out; repeated label rows count once.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm.texts import BROADCAST_ROWS, read_documents, small_batches
from botwatch.session import materialize
from botwatch.sources.tables import read_table

ORDER = 4
DISCOUNT = 0.75
MARGIN = 2.0
FOLDS = 4
HELD_OUT = 2

#: Labelled rows used at most, the lowest by a hash of their id.
MAX_LABELS = 250_000

#: A document with evidence at the chosen point scores this.
TOXIC_SCORE = 0.3

_LETTERS = re.compile(r"[^\W\d_]+")
_LETTERS_SQL = r"\p{L}+"


def fold_of(doc_id: Column) -> Column:
    """The document's fold; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def gram_counts(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """``gram``, ``toxic``, ``fold`` and ``n``: character n-grams of the labelled documents' words, held-out fold left out."""
    known = (labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
             .withColumn("fold", fold_of(F.col("doc_id"))).filter(F.col("fold") != HELD_OUT)
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labels))
    words = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
             .select("toxic", "fold", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_LETTERS_SQL), F.lit(0))).alias("word"))
             .groupBy("word", "toxic", "fold").agg(F.count("*").alias("n")))
    padded = F.concat(F.lit("^" * (ORDER - 1)), "word", F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substr(padded, i, F.lit(ORDER)))
    return words.select("toxic", "fold", "n", F.explode(grams).alias("gram")).groupBy("gram", "toxic", "fold").agg(F.sum("n").alias("n"))


def collect_counts(counts: DataFrame) -> list:
    """The counts of all n-grams as rows (``gram``, ``by``); the sample of labels bounds them."""
    return counts.groupBy("gram").agg(F.collect_list(F.struct("toxic", "fold", "n")).alias("by")).orderBy("gram").collect()


class SharedBackoff:
    """Interpolated Kneser-Ney probabilities of the orders below ``ORDER``, from distinct left neighbours."""

    def __init__(self, grams: set[str]) -> None:
        self.levels, self.known = [], {"": 1 / (1 + len({g[-1] for g in grams}))}
        while grams and len(next(iter(grams))) > 1:
            seen = Counter(g[1:] for g in grams)
            sums, kinds = Counter(), Counter()
            for g, n in seen.items():
                sums[g[:-1]] += n
                kinds[g[:-1]] += 1
            self.levels.append((seen, sums, kinds))
            grams = set(seen)

    def __call__(self, gram: str) -> float:
        if gram not in self.known:
            seen, sums, kinds = self.levels[ORDER - 1 - len(gram)]
            history, shorter = gram[:-1], self(gram[1:])
            total = sums[history]
            self.known[gram] = shorter if not total else (
                max(seen[gram] - DISCOUNT, 0) + DISCOUNT * kinds[history] * shorter) / total
        return self.known[gram]


def log_ratios(rows: list, without_fold: int | None) -> dict[str, float]:
    """For each n-gram, and for each history alone, the log of toxic over ordinary probability."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for gram, by in rows:
        for toxic, fold, n in by:
            if fold != without_fold:
                counts[int(toxic == 1)][gram] += n
    if not counts[0] or not counts[1]:
        return {}
    backoff = SharedBackoff({gram for gram, _ in rows})
    sums, kinds = [Counter(), Counter()], [Counter(), Counter()]
    for c in (0, 1):
        for gram, n in counts[c].items():
            sums[c][gram[:-1]] += n
            kinds[c][gram[:-1]] += 1

    def left(c: int, history: str) -> float:
        return DISCOUNT * kinds[c][history] / sums[c][history] if sums[c][history] else 1.0

    def likelihood(c: int, gram: str) -> float:
        history = gram[:-1]
        own = max(counts[c][gram] - DISCOUNT, 0) / sums[c][history] if sums[c][history] else 0.0
        return own + left(c, history) * backoff(gram[1:])

    ratios = {h: math.log(left(1, h) / left(0, h)) for h in sums[0].keys() | sums[1].keys()}
    ratios |= {g: math.log(likelihood(1, g) / likelihood(0, g)) for g in counts[0].keys() | counts[1].keys()}
    return ratios


class WordEvidence(dict):
    """Evidence of each word, computed when first asked for; it starts anew when it has grown large."""

    def __init__(self, ratios: dict[str, float]) -> None:
        super().__init__()
        self.ratios = ratios

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        text, get = f"{'^' * (ORDER - 1)}{word}$", self.ratios.get
        total = 0.0
        for i in range(len(word) + 1):
            ratio = get(text[i:i + ORDER])
            total += get(text[i:i + ORDER - 1], 0.0) if ratio is None else ratio
        self[word] = found = max(total - MARGIN, 0.0)
        return found


def evidence(docs: DataFrame, rows: list, text: Column, fold: Column | None = None) -> Column:
    """Mean evidence of a text's words under the model of all folds, or under that which has not seen ``fold``."""
    small_batches(docs.sparkSession)
    folds = [None] if fold is None else [f for f in range(FOLDS) if f != HELD_OUT]
    sent = docs.sparkSession.sparkContext.broadcast({f: log_ratios(rows, f) for f in folds})
    known: dict[int | None, WordEvidence] = {}  # for each Python worker

    @F.arrow_udf("double")
    def mean(text: pa.Array, fold: pa.Array) -> pa.Array:
        if not known:
            known.update({f: WordEvidence(r) for f, r in sent.value.items()})
        out = []
        for t, f in zip(text.to_pylist(), fold.to_pylist(), strict=True):
            words = _LETTERS.findall(t.lower()) if t else []
            out.append(sum(map(known[f].__getitem__, words)) / len(words) if words else 0.0)
        return pa.array(out, type=pa.float64())

    return mean(text, F.lit(None).cast("int") if fold is None else fold)


def toxic_point(scored: DataFrame) -> float:
    """The evidence that best separates toxic from ordinary rows of ``toxic`` and ``evidence`` (by F1).

    The rows are counted in bins of equal ratio, so what reaches the driver does not grow with them.
    """
    bins = scored.groupBy(F.round(10 * F.log(F.greatest("evidence", F.lit(1e-6)))).alias("bin")).agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count("*").alias("n")).orderBy(F.desc("bin")).collect()
    total, hits, taken, best = sum(b["toxic"] for b in bins), 0, 0, defaultdict(list)
    for b in bins:
        hits, taken = hits + b["toxic"], taken + b["n"]
        best[2 * hits / (taken + total) if total else 0.0].append(b["bin"])
    if not total:
        return 1.0
    places = best[max(best)]
    lower = max([b["bin"] for b in bins if b["bin"] < min(places)], default=min(places))
    return float(np.exp((min(places) + lower) / 20))


def unseen_evidence(docs: DataFrame, labels: DataFrame, rows: list, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``toxic`` and ``evidence`` of each labelled document outside the held-out fold, by a model that has not seen its fold.

    Texts are never shuffled: few labels go to the texts, and many meet the evidence of all documents.
    """
    fold = fold_of(F.col("doc_id"))
    known = materialize(labels.filter("toxic IS NOT NULL").select("doc_id", "toxic").distinct())
    texts = docs.select("doc_id", "text").filter(fold != HELD_OUT)
    if known.count() <= broadcast_rows:
        texts = texts.join(F.broadcast(known), "doc_id", "left_semi")
    found = texts.select("doc_id", evidence(docs, rows, F.col("text"), fold.cast("int")).alias("evidence"))
    return found.join(known, "doc_id").select("toxic", "evidence")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each document."""
    rows = collect_counts(gram_counts(docs, labels))
    fold = fold_of(F.col("doc_id"))
    scored = docs.select("doc_id", F.coalesce(fold == HELD_OUT, F.lit(False)).alias("held_out"),
                         evidence(docs, rows, F.col("text")).alias("evidence"))
    point = toxic_point(unseen_evidence(docs, labels, rows))
    score = F.col("evidence") / (F.col("evidence") + point * (1 - TOXIC_SCORE) / TOXIC_SCORE)
    return (scored.withColumn("score", score)
            .select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, from labels outside the held-out fold."""
    return toxicity_scores(read_documents(spark, folder), read_table(spark, folder, "labels"))
