"""Find credentials in texts, with a random forest to drop false positives.

Candidates are all values assigned to a name that means a credential (``password = ...``,
``"api_key": ...``, ``?access_token=...``), and elsewhere long strings of letters, digits
and a few signs with at least one digit. A name before ``=`` or ``:`` is not part of them. The forest judges each by its length, how often its characters change class,
how much of it is made of ordinary words (the dictionary: frequent words of the
documents), the reliability of its path (where the document comes from), and the words
beside it. It learns from labelled findings, such as those that people have reviewed.

Where none are given, clear cases among the candidates serve as labels: a quoted value
of mixed characters assigned to a name that means a credential is one, and so is a key in
a provider's format; a number without such a name is none. The forest then judges what no
rule decides, too.

Only SQL functions and the forest of Spark's own library run here. Null and empty texts
have no candidates. Repeated rows are searched one by one.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm.spans import pattern_matches, replace_spans
from botwatch.llm.texts import read_documents, sent_if_small, unused_name
from botwatch.session import materialize

NAMES = r"(?i:token|secret(?!ar)|passw(?:or)?d|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth(?!or(?!i[sz])))"
CREDENTIAL_NAMES = NAMES + r"[\w-]*$"

#: Just behind ``name =``, with or without an opening quote; the short look back spares the long one at most places.
_VALUE = r"(?<=[=:>][\s\"']{0,4})(?<=" + NAMES + r"[\w-]{0,24}[\"']?\s{0,3}[=:]{1,3}>?\s{0,3}(?i:(?:bearer|basic)\s)?"
_UNQUOTED = r"(?:[^\s\"'<>&;,)}\]]|[&;,)}\]](?!(?:amp;)?[\w.-]*=|[&;,)}\]\"'<>]*(?:\s|$)))++"
_LONG = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![\w+/\"'$-]))?+(?!=)"
CANDIDATE = "|".join([
    _VALUE + r"\")(?:[^\"\\\n]|\\.)++(?=\")", _VALUE + r"')(?:[^'\\\n]|\\.)++(?=')",
    _VALUE + r"[\"']?)(?!(?i:bearer|basic)\s)" + _UNQUOTED, _LONG])

#: Keys that their providers mark by a prefix.
KEY_FORMATS = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,})$"
ASSIGNED = r"([\p{L}_][\p{L}\p{N}_-]*)[\"']?\s*[=:]+>?\s*(?i:(?:bearer|basic)\s)?[\"']?$"
BESIDE_CHARS = 40

#: Words of the dictionary, the most frequent ones; findings that the forest is fitted on at most.
DICTIONARY_WORDS = 20_000
MAX_FINDINGS = 100_000

FEATURES = ["length", "changes", "digits", "coverage", "path_rate", "before_rate", "assigned", "quoted", "named"]


def find_candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """``key``, ``id``, ``path``, ``start``, ``end``, ``value``, ``before`` (text on the left) and ``after`` (one character)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    begin = F.greatest(F.col("s.start") - BESIDE_CHARS, F.lit(0))
    return (docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(path_col).alias("path"), text.alias("text"))
            .filter(F.col("text").rlike(CANDIDATE)).withColumn("s", F.explode(pattern_matches(F.col("text"), CANDIDATE)))
            .select("key", "id", "path", "s.*", F.substr("text", begin + 1, F.col("s.start") - begin).alias("before"),
                    F.substr("text", F.col("s.end") + 1, F.lit(1)).alias("after")))


def frequent_words(docs: DataFrame, text_col: str, size: int = DICTIONARY_WORDS) -> DataFrame:
    """``part``: the most frequent words of three letters or more, each document counting a word once."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(r"[a-z]{3,}"), F.lit(0)))
    return (docs.select(F.explode(words).alias("part")).groupBy("part").agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), "part").limit(size).select("part"))


def _changes(value: Column) -> Column:
    """How often neighbouring characters differ in class (digit, upper case, other)."""
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[A-Z]+", "A"), "[^0A]+", "a")
    return F.length(classes) - 1


def describe(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``found`` with the features that need no labels, and the nearest word on the left (``word``)."""
    parts = found.select("value").distinct().withColumn("part", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))))
    covered = parts.join(F.broadcast(dictionary), "part").groupBy("value").agg(F.sum(F.length("part")).alias("covered"))
    name = F.regexp_extract("before", ASSIGNED, 1)
    return found.join(covered, "value", "left").select(
        "key", "id", "path", "start", "end", "value",
        F.length("value").cast("double").alias("length"), _changes(F.col("value")).cast("double").alias("changes"),
        (F.length(F.regexp_replace("value", "[^0-9]", "")) / F.length("value")).alias("digits"),
        (F.coalesce("covered", F.lit(0)) / F.length("value")).alias("coverage"),
        (name != "").cast("double").alias("assigned"), F.col("after").isin('"', "'").cast("double").alias("quoted"),
        name.rlike(CREDENTIAL_NAMES).cast("double").alias("named"),
        F.lower(F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1)).alias("word"))


def clear_cases(described: DataFrame) -> DataFrame:
    """``key``, ``start`` and ``label`` of the candidates that a rule decides."""
    mixed = (F.col("changes") > 0) & ~F.col("value").rlike(r"\s")
    label = (F.when((F.col("named") == 1) & (F.col("quoted") == 1) & mixed | F.col("value").rlike(KEY_FORMATS), 1.0)
             .when((F.col("digits") == 1) & (F.col("named") == 0), 0.0))
    return described.select("key", "start", label.alias("label")).filter("label IS NOT NULL")


def _rates(described: DataFrame, labelled: DataFrame) -> DataFrame:
    """``path_rate`` and ``before_rate``: the share of true findings on the path and after the word, shrunk to that of all."""
    mean = labelled.agg(F.avg("label")).first()[0] or 0.0
    out = described
    for column, rate in (("path", "path_rate"), ("word", "before_rate")):
        rates = labelled.groupBy(F.col(column).alias("of")).agg(((F.sum("label") + 5 * mean) / (F.count("*") + 5)).alias(rate))
        out = out.join(sent_if_small(materialize(rates)), F.col(column).eqNullSafe(F.col("of")), "left").drop("of")
    return out.fillna(mean, ["path_rate", "before_rate"])


def judge_findings(described: DataFrame, labels: DataFrame) -> DataFrame:
    """``described`` with ``score``, the forest's probability that a candidate is a credential.

    ``labels`` has ``key``, ``start`` and ``label`` (1 or 0). If all are alike, they hold for their own candidates,
    and the name decides the others.
    """
    labelled = materialize(described.join(labels.distinct(), ["key", "start"]).orderBy(F.xxhash64("key", "start"), "key", "start", "label").limit(MAX_FINDINGS))
    kinds = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        known = labels.groupBy("key", "start").agg(F.max("label").alias("label"))
        return described.join(known, ["key", "start"], "left").select(*described.columns, F.coalesce("label", "named").alias("score"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = _rates(labelled, labelled)
    forest = RandomForestClassifier(numTrees=30, maxDepth=5, seed=1, subsamplingRate=0.7).fit(vectors.transform(train))
    scored = forest.transform(vectors.transform(_rates(described, labelled)))
    return scored.select(*described.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source") -> DataFrame:
    """Every candidate with its ``score`` and ``secret`` (score of 0.5 or more)."""
    found = materialize(find_candidates(docs, id_col, text_col, path_col))
    described = materialize(describe(found, materialize(frequent_words(docs, text_col))))
    return judge_findings(described, labels or clear_cases(described)).withColumn("secret", F.col("score") >= 0.5)


def redact_secrets(docs: DataFrame, mark: str = "[secret]", id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """All documents, with ``mark`` in place of each credential."""
    key, spans = unused_name(docs, "key"), unused_name(docs, "spans")
    found = find_secrets(docs, id_col=id_col, text_col=text_col, path_col=path_col).filter("secret")
    cut = materialize(found.groupBy(F.col("key").alias(key)).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias(spans)))
    joined = docs.withColumn(key, F.xxhash64(id_col, text_col)).join(sent_if_small(cut), key, "left")
    text = F.when(F.col(spans).isNull(), F.col(text_col)).otherwise(replace_spans(F.col(text_col), F.col(spans), mark))
    return joined.withColumn(text_col, text).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Strings in the documents that may be credentials, where they stand, and whether they are."""
    found = find_secrets(read_documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), "start", "end", *FEATURES[:4], "score", "secret")
