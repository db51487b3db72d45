import random
from collections import Counter

from pyspark.sql import functions as F

from botwatch.plans.common import split_edits
from botwatch.operators.splits import chronological_split, stratified_split
from botwatch.sources.tables import read_valid_edits


def test_ten_rows_give_8_1_1(spark):
    df = spark.createDataFrame([(i, float(100 - i)) for i in range(10)], "seq bigint, epoch_s double")
    got = {r["seq"]: r["split"] for r in chronological_split(df).collect()}
    order = sorted(range(10), key=lambda i: (100 - i, i))
    assert [got[i] for i in order] == ["train"] * 8 + ["validation", "test"]


def test_matches_a_sort_with_ties_and_copies(spark):
    rnd = random.Random(3)
    rows = []
    for s in range(1, 700):
        t = float(rnd.randint(0, 40))
        rows.append((s, t))
        if rnd.random() < 0.1:
            rows.append((s, t))
    df = spark.createDataFrame(rows, "seq bigint, epoch_s double").repartition(5)
    got = Counter((r["seq"], r["split"]) for r in chronological_split(df).collect())
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    n = len(ordered)
    want = Counter()
    for i, (s, _) in enumerate(ordered):
        want[(s, "train" if i < int(0.8 * n) else "validation" if i < int(0.9 * n) else "test")] += 1
    assert got == want


def test_stratified_quota_and_repeatability(spark):
    rows = [(i, i % 7 == 0 or i % 3 == 0) for i in range(2004)]
    df = spark.createDataFrame(rows, "log_row bigint, bot_ground_truth boolean")
    a = {r["log_row"]: r["split"] for r in stratified_split(df, "bot_ground_truth", "log_row", 42).collect()}
    b = {r["log_row"]: r["split"] for r in
         stratified_split(df.repartition(7), "bot_ground_truth", "log_row", 42).collect()}
    assert a == b
    n = len(rows)
    test = [i for i, s in a.items() if s == "test"]
    assert len(test) == -(-n // 10)
    for label in (True, False):
        n_c = sum(1 for _, y in rows if y == label)
        t_c = sum(1 for i in test if rows[i][1] == label)
        assert abs(t_c - 0.1 * n_c) <= 1
    c = {r["log_row"]: r["split"] for r in stratified_split(df, "bot_ground_truth", "log_row", 7).collect()}
    assert c != a


def test_stratified_split_keeps_a_null_class(spark):
    rows = [(i, None if i % 5 == 0 else i % 3 == 0) for i in range(203)]
    df = spark.createDataFrame(rows, "log_row bigint, bot_ground_truth boolean")
    got = {r["log_row"]: r["split"] for r in stratified_split(df, "bot_ground_truth", "log_row").collect()}
    labels = dict(rows)
    assert sum(1 for s in got.values() if s == "test") == 21
    for label in (None, True, False):
        n_c = sum(1 for v in labels.values() if v == label)
        t_c = sum(1 for i, s in got.items() if s == "test" and labels[i] == label)
        assert abs(t_c - 0.1 * n_c) <= 1


def test_test_split_bounds_the_scan(spark, sf0001):
    """One split holds the rows of the whole split table, and its time range is a pushed filter."""
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # show all pushed filters
    whole = split_edits(spark, sf0001).groupBy("split").agg(F.count("*"), F.sum(F.col("seq").cast("decimal(38,0)"))).collect()
    for name, n, seqs in whole:
        part = split_edits(spark, sf0001, only=name)
        assert tuple(part.agg(F.count("*"), F.sum(F.col("seq").cast("decimal(38,0)"))).first()) == (n, seqs)
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert ("GreaterThanOrEqual(epoch_s" in plan) == (name != "train")
        assert ("LessThan(epoch_s" in plan) == (name != "test")


def test_split_reads_the_table_once(spark, sf0001):
    """Rows are compared with those at the cuts, so no row is ranked and the scan isn't repeated."""
    plan = chronological_split(read_valid_edits(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_copies_on_both_sides_of_a_cut(spark):
    df = spark.createDataFrame([(1, 5.0)] * 10 + [(2, None)], "seq bigint, epoch_s double")
    got = Counter(r["split"] for r in chronological_split(df).collect())
    assert got == {"train": 8, "validation": 1, "test": 1}
