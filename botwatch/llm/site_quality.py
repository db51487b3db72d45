"""Combine each document's own quality evidence with that of its host and section.

A classifier learns from labelled documents how likely a text is a good one. The
mean of these probabilities tells about a host, and about each section (path) of a
host. Sparse ones are unreliable, so their means are shrunk: a section's toward its
host's, a host's toward the mean of all. How strongly is estimated from the data, by
how much groups differ beyond what chance explains (empirical Bayes). A document's
odds are then multiplied by how much its section's odds differ from those of all
documents. It doesn't count among its own neighbours.

Null and empty texts are judged like any other, by their counts; null hosts and
sections are groups of their own. Without labels of both kinds every text scores 0.5
before its site counts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm.quality_rules import rule_values, text_measures
from botwatch.llm.texts import read_documents, sent_if_small
from botwatch.session import materialize
from botwatch.sources.tables import read_table

#: Labelled documents that the classifier is fitted on at most, the lowest by a hash of their id.
MAX_LABELS = 200_000

#: Probabilities stay this far from 0 and 1, so that a site can always change a verdict.
EDGE = 0.001


def _features(m: Column) -> list[Column]:
    values = [F.least(v, F.lit(20.0)).alias(f"f_{name}") for name, v in rule_values(m).items()]
    return [*values, F.log1p(m["n_words"]).alias("f_length")]


def text_evidence(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``key``, ``id``, ``host``, ``path`` and ``p``, the classifier's probability that the text is good."""
    features = measured.select("key", "id", "host", "path", *_features(F.col("m")))
    names = [c for c in features.columns if c.startswith("f_")]
    known = labels.filter("quality IS NOT NULL").select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label")).distinct()
    train = materialize(features.join(known, "id").orderBy(F.xxhash64("id"), "id", "label", "key").limit(MAX_LABELS))
    if train.select("label").distinct().count() < 2:
        return features.select("key", "id", "host", "path", F.lit(0.5).alias("p"))
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    model = LogisticRegression(maxIter=30, regParam=1e-3, probabilityCol="probability").fit(vectors.transform(train))
    p = vector_to_array("probability")[1]
    return model.transform(vectors.transform(features)).select(
        "key", "id", "host", "path", F.least(F.greatest(p, F.lit(EDGE)), F.lit(1 - EDGE)).alias("p"))


def prior_strength(groups: DataFrame, mean: float) -> float:
    """How many documents a group's prior is worth, from rows of ``n`` and ``s`` (sum of probabilities) for each group.

    The spread of group means that remains after that expected within groups gives the beta prior's size.
    """
    row = groups.filter("n > 1").agg(
        F.sum(F.col("n") * (F.col("s") / F.col("n") - mean) ** 2).alias("between"), F.sum("n").alias("n"),
        F.sum(F.col("q") - F.col("s") ** 2 / F.col("n")).alias("within"), F.count("*").alias("groups")).first()
    if not row["groups"] or row["n"] <= row["groups"]:
        return 10.0
    noise = row["within"] / (row["n"] - row["groups"])
    spread = max((row["between"] - row["groups"] * noise) / row["n"], 1e-6)
    return min(max(noise / spread, 1.0), 1e6)


def site_posteriors(evidence: DataFrame) -> DataFrame:
    """``evidence`` with ``host_mean``, ``path_mean`` (both shrunk, the document itself left out) and ``score``."""
    sums = [F.count("*").alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") ** 2).alias("q")]
    paths = materialize(evidence.groupBy("host", "path").agg(*sums))
    hosts = materialize(paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q")))
    total = hosts.agg(F.sum("n"), F.sum("s")).first()
    mean = total[1] / total[0] if total[0] else 0.5
    host_weight, path_weight = prior_strength(hosts, mean), prior_strength(paths, mean)
    sites = materialize(paths.select(F.col("host").alias("h"), F.col("path").alias("w"), F.col("n").alias("path_n"), F.col("s").alias("path_s")).join(
        hosts.select(F.col("host").alias("g"), F.col("n").alias("host_n"), F.col("s").alias("host_s")), F.col("h").eqNullSafe(F.col("g"))).drop("g"))
    host_mean = (F.col("host_s") - F.col("p") + host_weight * mean) / (F.col("host_n") - 1 + host_weight)
    path_mean = (F.col("path_s") - F.col("p") + path_weight * F.col("host_mean")) / (F.col("path_n") - 1 + path_weight)

    def odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    logit = odds(F.col("p")) + odds(F.col("path_mean")) - odds(F.lit(mean))
    return (evidence.join(sent_if_small(sites), F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("w")))
            .withColumn("host_mean", host_mean).withColumn("path_mean", path_mean).withColumn("score", 1 / (1 + F.exp(-logit)))
            .drop("h", "w", "path_n", "path_s", "host_n", "host_s"))


def site_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``p`` (the text alone), ``host_mean``, ``path_mean``, ``score`` and ``good`` for each document."""
    measured = materialize(docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), host.alias("host"),
                                       path.alias("path"), text_measures(F.col(text_col)).alias("m")))
    evidence = materialize(text_evidence(measured, labels))
    return site_posteriors(evidence).select("id", "host", "path", "p", "host_mean", "path_mean", "score", (F.col("score") >= 0.5).alias("good"))


def document_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document given its text, its source (as host) and the source's part in its language (as section)."""
    found = site_quality(read_documents(spark, folder), read_table(spark, folder, "labels"), F.col("source"), F.col("lang"))
    return found.withColumnRenamed("id", "doc_id")
