"""Detector metrics and label counts, each one aggregate pass with map-side combine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def confusion_counts(pred: Column | str, truth: Column | str) -> list[Column]:
    """Aggregate expressions tp, fp, tn, fn; bot (true) is the positive class."""
    p, t = _c(pred), _c(truth)
    return [F.count_if(p & t).cast("bigint").alias("tp"),
            F.count_if(p & ~t).cast("bigint").alias("fp"),
            F.count_if(~p & ~t).cast("bigint").alias("tn"),
            F.count_if(~p & t).cast("bigint").alias("fn")]


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def with_scores(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1 to a table of tp/fp/tn/fn; empty denominators give 0."""
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    out = (counts.withColumn("accuracy", _ratio(tp + tn, tp + fp + tn + fn))
           .withColumn("precision", _ratio(tp, tp + fp))
           .withColumn("recall", _ratio(tp, tp + fn)))
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))


def classification_report(df: DataFrame, pred: Column | str, truth: Column | str,
                          group_cols: tuple = ()) -> DataFrame:
    """tp, fp, tn, fn, accuracy, precision, recall, f1 (per group when ``group_cols`` is given)."""
    agg = df.groupBy(*group_cols).agg(*confusion_counts(pred, truth))
    return with_scores(agg)


def label_counts(truth: Column | str = "is_bot") -> list[Column]:
    """total, bots, humans."""
    t = _c(truth)
    return [F.count(F.lit(1)).cast("bigint").alias("total"),
            F.count_if(t).cast("bigint").alias("bots"),
            F.count_if(~t).cast("bigint").alias("humans")]


def percent(part: Column, total: Column) -> Column:
    """100 * part / total; null when total is 0."""
    return F.try_divide(100.0 * part.cast("double"), total.cast("double"))


def one_row(*parts: tuple[DataFrame, dict]) -> DataFrame:
    """Scalar aggregates of several tables side by side in one row, without a join.

    Each part is ``(table, {name: aggregate expression})``; every table is
    reduced to one row, the rows are unioned and folded together.
    """
    names = [n for _, aggs in parts for n in aggs]
    rows = None
    for df, aggs in parts:
        r = df.agg(*[e.alias(n) for n, e in aggs.items()])
        types = dict(r.dtypes)
        r = r.select(*[F.col(n) if n in aggs else F.lit(None).alias(n) for n in names])
        for n in aggs:
            r = r.withColumn(n, F.col(n).cast(types[n]))
        rows = r if rows is None else rows.unionByName(r, allowMissingColumns=True)
    return rows.agg(*[F.max(n).alias(n) for n in names])
