"""Quality rules whose cutoffs come with a guarantee for clean documents.

Each rule compares a share computed from one text (symbols per word, repeated
lines, repeated words, characters per word) with a cutoff. For each stratum (the
language) every cutoff of a fixed grid is tried on labelled holdout documents.
An exact binomial test decides whether the cutoff rejects less than
``max_rejected`` of the clean documents; its level is divided by the number of
tests, so all cutoffs chosen hold together with probability ``1 - error``. Among
those that pass, the cutoff with the best balance of junk rejected to clean
documents rejected is taken. A stratum with too few labels to prove anything
keeps all its documents.

Only SQL functions run here; repeated windows are found inside each text, so no
text is shuffled. Null texts have no words. A null stratum is one of its own;
repeated rows are judged alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.texts import SPACES, read_documents, sent_if_small, unused_name
from botwatch.session import materialize
from botwatch.sources.tables import read_table

#: Rules and the cutoffs tried for each: a document above the cutoff is rejected.
CUTOFFS = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0],
    "repeated_lines": [0.1, 0.2, 0.3, 0.4, 0.5, 0.7],
    "repeated_words": [0.02, 0.05, 0.1, 0.15, 0.2],
    "chars_per_word": [7.0, 8.0, 9.0, 10.0, 12.0, 15.0],
}

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Rejecting a clean document weighs as much as keeping so many low-quality ones (shares of each).
CLEAN_COST = 20


def _bind(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once for each row however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW_WORDS`` that occur twice or more in the text."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS),
                           lambda i: F.xxhash64(*[hashes[i + k] for k in range(WINDOW_WORDS)]))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _bind(ordered, lambda s: F.filter(s, lambda x, j: (
            (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]))))
        return F.aggregate(
            F.array_sort(F.transform(starts, lambda x: x["i"])),
            F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n")),
            lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(F.lit(WINDOW_WORDS), i - seen["last"])).alias("n")),
            lambda seen: seen["n"])

    counted = _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _bind(
        windows(hashes), lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(counted)


def _n_word_chars(text: Column) -> Column:
    return F.length(F.translate(text, " \t\n\x0b\f\r", ""))


def text_measures(text: Column) -> Column:
    """A struct of counts of one text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (in windows that repeat)."""
    text = F.coalesce(text, F.lit(""))
    return _bind(F.filter(F.split(text, SPACES), lambda w: F.length(w) > 0), lambda words: _bind(
        F.filter(F.split(text, "\n"), lambda line: _n_word_chars(line) > 0), lambda lines: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _n_word_chars(text).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))))


def fails_basics(m: Column) -> Column:
    """Too short, or mostly repetition."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def rule_values(m: Column) -> dict[str, Column]:
    """The value that each rule compares with its cutoff; 0 for a text without words."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0))

    return {"symbols_per_word": share("n_symbols", "n_words"), "repeated_lines": share("n_dup_lines", "n_lines"),
            "repeated_words": share("n_repeat_words", "n_words"), "chars_per_word": share("word_chars", "n_words")}


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Bin(n, p), for k up to the mean; 1 beyond, where no test at a useful level passes.

    The largest term is built in logarithms; the others follow from it by their ratios.
    """
    steps = F.sequence(F.lit(0), k)
    choose = F.aggregate(steps, F.lit(0.0), lambda a, j: a + F.when(j > 0, F.log((n - k + j) / j)).otherwise(0.0))
    largest = F.exp(choose + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.aggregate(
        steps, F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, j: F.struct((a["term"] * (k - j) / (n - k + j + 1) * ((1 - p) / p)).alias("term"),
                              (a["sum"] + a["term"]).alias("sum")),
        lambda a: a["sum"])
    return F.when((n > 0) & (k <= n * p), largest * terms).otherwise(1.0)


def safe_cutoffs(labelled: DataFrame, max_rejected: float = 0.01, error: float = 0.05) -> DataFrame:
    """One row for each ``stratum`` and ``rule`` with a proven ``cutoff``.

    ``labelled`` has ``stratum``, ``good`` (boolean) and a column for each rule.
    """
    tried = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (F.col(rule) > c).alias("rejected"))
                      for rule, grid in CUTOFFS.items() for c in grid])
    counts = (labelled.select("stratum", "good", F.explode(tried).alias("t")).groupBy("stratum", "t.rule", "t.cutoff")
              .agg(F.count_if("good").alias("n"), F.count_if(F.col("good") & F.col("t.rejected")).alias("k"),
                   F.count_if(~F.col("good")).alias("n_bad"), F.count_if(~F.col("good") & F.col("t.rejected")).alias("k_bad")))
    tests = F.count("*").over(Window.partitionBy())
    gain = F.coalesce(F.try_divide("k_bad", "n_bad"), F.lit(0.0)) - CLEAN_COST * F.try_divide("k", "n")
    return (counts.withColumn("level", F.lit(error) / tests)
            .filter(binomial_tail(F.col("k"), F.col("n"), max_rejected) <= F.col("level"))
            .withColumn("gain", gain).filter("gain > 0")
            .groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("gain", "cutoff")).alias("cutoff")))


def _rejected(values: dict[str, Column], cutoffs: Column) -> Column:
    """Whether any rule's value is above its cutoff in the map ``cutoffs``."""
    above = [F.coalesce(v > F.try_element_at(cutoffs, F.lit(rule)), F.lit(False)) for rule, v in values.items()]
    return F.greatest(*above)


def judge(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
          measures_col: str = "m", out_col: str = "kept") -> DataFrame:
    """``measured`` with a boolean ``out_col``; ``measures_col`` is ``text_measures`` of the text.

    ``labels`` has ``id_col`` and ``quality`` (1: clean). Cutoffs are few, at most one for each rule and stratum
    with hundreds of labels, so they are broadcast.
    """
    m = F.col(measures_col)
    good = labels.filter("quality IS NOT NULL").select(F.col(id_col).alias("of"), (F.col("quality") == 1).alias("good")).distinct()
    labelled = (measured.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), m.alias("m"))
                .filter(~fails_basics(F.col("m")))
                .select("id", "stratum", *[v.alias(rule) for rule, v in rule_values(F.col("m")).items()])
                .join(good, F.col("id") == F.col("of")))
    name, stratum = unused_name(measured, "cutoffs"), unused_name(measured, "stratum")
    cutoffs = safe_cutoffs(labelled).groupBy(F.col("stratum").alias(stratum)).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(name))
    joined = measured.join(F.broadcast(cutoffs), measured[stratum_col].eqNullSafe(cutoffs[stratum]), "left")
    return joined.withColumn(out_col, ~fails_basics(m) & ~_rejected(rule_values(m), F.col(name))).drop(name, stratum)


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
                        text_col: str = "text") -> DataFrame:
    """The documents that pass, with their own columns. Each text is measured once; only the keys of rejected ones return to it."""
    key = unused_name(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64(id_col, text_col))
    measured = materialize(keyed.select(key, F.col(id_col).alias("id"), F.col(stratum_col).alias("lang"), text_measures(F.col(text_col)).alias("m")))
    rejected = judge(measured, labels.withColumnRenamed(id_col, "id"), "id").filter("NOT kept").select(key).distinct()
    return keyed.join(sent_if_small(materialize(rejected)), key, "left_anti").drop(key)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's text, and whether it passes the quality rules."""
    measured = materialize(read_documents(spark, folder).select("doc_id", "lang", text_measures(F.col("text")).alias("m")))
    return judge(measured, read_table(spark, folder, "labels")).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        fails_basics(F.col("m")).alias("base_failed"), "kept")
