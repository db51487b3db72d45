import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from botwatch.operators.bloom import (BloomShape, artifact_row, bloom_shape, build_words, merge_words, probe,
                                      set_bit_positions, words_from_bit_array)
from botwatch.plans.filters import filter_contents
from botwatch.sources.artifacts import read_artifact, write_artifact
from botwatch.sources.tables import WIKI_EDITS_SCHEMA
from tests.scalar_hash import positions

# Account names made up for the tests, with case, spaces, Unicode and the empty name.
NAMES = ["LinkBot", "linkbot", "Link Bot", "Ärchivbot", "日本語ボット", "", "x" * 300, "2001:db8::1"]


def test_build_sets_exactly_the_hashed_bits(spark):
    shape = BloomShape(97, 3)
    df = spark.createDataFrame([(n,) for n in NAMES + NAMES], "username string")
    bits = {r[0] for r in set_bit_positions(build_words(df, "username", shape)).collect()}
    assert bits == {p for n in NAMES for p in positions(n, 97, 3)}


def test_probe_has_no_false_negatives_and_paths_agree(spark):
    rnd = random.Random(5)
    keys = [f"user{rnd.randint(0, 10**6)}" for _ in range(60)]
    shape = bloom_shape(len(keys), 0.1)
    words = build_words(spark.createDataFrame([(k,) for k in keys], "k string"), "k", shape)
    probes = keys + [f"other{i}" for i in range(300)] + [None]
    df = spark.createDataFrame([(k,) for k in probes], "k string")
    small = {r["k"]: r["hit"] for r in probe(df, "k", words, shape).collect()}
    large = {r["k"]: r["hit"] for r in probe(df, "k", words, shape, broadcast_max_words=0).collect()}
    bits = {p for k in keys for p in positions(k, shape.m, shape.k)}
    want = {k: all(p in bits for p in positions(k, shape.m, shape.k)) for k in probes}
    assert small == want == large
    assert all(small[k] for k in keys)


def test_merged_builds_equal_one_build(spark):
    shape = BloomShape(211, 4)
    a = spark.createDataFrame([(n,) for n in NAMES[:4]], "k string")
    b = spark.createDataFrame([(n,) for n in NAMES[3:]], "k string")
    whole = spark.createDataFrame([(n,) for n in NAMES], "k string")
    merged = {r[0] for r in set_bit_positions(merge_words(build_words(a, "k", shape), build_words(b, "k", shape))).collect()}
    one = {r[0] for r in set_bit_positions(build_words(whole, "k", shape)).collect()}
    assert merged == one


def test_artifact_round_trip(spark, tmp_path):
    shape = BloomShape(130, 3)
    words = build_words(spark.createDataFrame([(n,) for n in NAMES], "k string"), "k", shape)
    art = artifact_row(spark, words, shape, 0.1, len(NAMES))
    write_artifact(art, str(tmp_path / "a"))
    back = read_artifact(spark, str(tmp_path / "a")).collect()[0]
    assert (back["size"], back["hash_count"], back["fp_rate"], back["inserted"]) == (130, 3, 0.1, len(NAMES))
    assert len(back["bit_array"]) == 130
    assert {i for i, b in enumerate(back["bit_array"]) if b} == {p for n in NAMES for p in positions(n, 130, 3)}
    again = words_from_bit_array(read_artifact(spark, str(tmp_path / "a")).withColumn("filter_id", F.lit(1)))
    assert {r[0] for r in set_bit_positions(again.select("word_idx", "bits")).collect()} == \
        {i for i, b in enumerate(back["bit_array"]) if b}


def test_empty_filter_hits_nothing(spark):
    shape = BloomShape(64, 2)
    empty = spark.createDataFrame([], "word_idx bigint, bits bigint")
    df = spark.createDataFrame([(n,) for n in NAMES], "k string")
    assert not any(r["hit"] for r in probe(df, "k", empty, shape).collect())


def test_filter_contents_estimates_keys(spark, tmp_path):
    """Made-up filters: one of 500 keys without a saved count, one empty, one full."""
    shape = bloom_shape(500, 0.05)
    keys = spark.range(500).select(F.concat(F.lit("Bot"), "id").alias("username"))
    rows = [artifact_row(spark, build_words(keys, "username", shape), shape, 0.05, None),
            artifact_row(spark, build_words(keys.limit(0), "username", shape), shape, 0.05, 0),
            artifact_row(spark, build_words(keys, "username", BloomShape(8, 3)), BloomShape(8, 3), 0.05, 500)]
    saved = [r.select(F.lit(i).cast("bigint").alias("filter_id"), F.current_timestamp().alias("created_at"), "*") for i, r in enumerate(rows)]
    saved[0].unionByName(saved[1]).unionByName(saved[2]).write.parquet(f"{tmp_path}/bot_filters.parquet")
    edits = [(i, f"Bot{i % 40}", i % 2 == 0, 1.0) for i in range(80)]
    schema = T.StructType([f for f in WIKI_EDITS_SCHEMA.fields if f.name in ("seq", "username", "is_bot", "epoch_s")])
    edits = spark.createDataFrame([], WIKI_EDITS_SCHEMA).unionByName(spark.createDataFrame(edits, schema), allowMissingColumns=True)
    edits.write.parquet(f"{tmp_path}/wiki_edits.parquet")
    got = {r["filter_id"]: r for r in filter_contents(spark, str(tmp_path)).collect()}
    assert got[0]["inserted"] is None and abs(got[0]["estimated_keys"] - 500) < 25 and got[0]["bots_hit"] == 20
    assert (got[1]["set_bits"], got[1]["estimated_keys"], got[1]["bots_hit"]) == (0, 0, 0)
    assert (got[2]["set_bits"], got[2]["estimated_keys"], got[2]["bots_hit"]) == (8, None, 20)


def test_filter_of_millions_of_keys_is_probed_in_place(spark):
    keys = spark.createDataFrame([("a",), ("b",)], "key string")
    shape = bloom_shape(5_000_000, 0.1)
    found = probe(keys, "key", build_words(keys.filter("key = 'a'"), "key", shape), shape)
    assert "_key" not in found._jdf.queryExecution().optimizedPlan().toString()  # no join on distinct keys
    assert sorted(map(tuple, found.collect())) == [("a", True), ("b", False)]
