import hashlib

from botwatch.functions import comment_keywords, edit_size, formatted_time, signature, standin_score
from botwatch.functions.score import offline_bot, online_bot


def test_comment_keywords(spark):
    rows = [("Robot: Automatic prefix update", "fix auto bot"), ("Added text, then REVERTED", "revert added"),
            ("bot bot bot", "bot"), ("copyedit", "generic_edit"), ("", "generic_edit"), (None, "generic_edit"),
            ("  UNDO the Updated Fix  ", "undo fix updated")]
    df = spark.createDataFrame(rows, "comment string, want string")
    got = df.select(comment_keywords("comment").alias("k"), "want").collect()
    assert all(r["k"] == r["want"] for r in got), got


def test_formatted_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1710037800.0,), (1710037800.9,), (None,), (0.0,)], "epoch_s double")
        got = [r[0] for r in df.select(formatted_time("epoch_s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-03-10 02:30:00", "2024-03-10 02:30:00", None, "1970-01-01 00:00:00"]


def test_edit_size_needs_both_lengths(spark):
    df = spark.createDataFrame([(10, 4), (None, 4), (10, None), (5, 5)], "length_new bigint, length_old bigint")
    assert [r[0] for r in df.select(edit_size()).collect()] == [6, None, None, 0]


def test_signature_examples(spark):
    rows = [(None, "generic_edit", "A", None), (5.0, "fix bot", "A", -3), (1e7, "bot", None, 12), (-3.0, "auto", "", None)]
    df = spark.createDataFrame(rows, "ti double, kw string, title string, size bigint")
    got = [r[0] for r in df.select(signature("ti", "kw", "title", "size")).collect()]
    texts = ["|generic_edit|A|", "5.0|fix bot|A|-3", "10000000.0|bot||12", "-3.0|auto||"]
    assert got == [hashlib.sha256(t.encode()).hexdigest() for t in texts]
    assert got[0] == "e35ccc1bd14e4f9690a1dcfdde660052dbb93960d85b3d9ec2bb0479778e762e"
    assert got[1] == "571515385cc20230cf4ce1e06de02ef4de90b72c4b3983a0ed9616a539d55993"


def test_standin_score_and_thresholds(spark):
    df = spark.createDataFrame([("Bot run",), ("automatic",), ("UPDATED",), ("typo fix",), ("hello",), (None,)], "comment string")
    out = df.select(standin_score("comment").alias("s")).select(
        "s", offline_bot("s").alias("off"), online_bot("s").alias("on")).collect()
    assert [r["s"] for r in out] == [0.9, 0.5, 0.5, 0.2, 0.05, 0.05]
    assert [r["off"] for r in out] == [True, True, True, False, False, False]
    assert [r["on"] for r in out] == [True, True, True, False, False, False]
    edge = spark.createDataFrame([(0.5,), (0.2,)], "s double").select(offline_bot("s"), online_bot("s")).collect()
    assert (edge[0][0], edge[1][1]) == (True, False)


def test_keyword_flags_match_keywords(spark):
    from botwatch.plans.common import keyword_flags
    df = spark.createDataFrame([("Reverted fix",), (None,)], "comment string")
    r = keyword_flags(df).collect()
    assert (r[0]["revert"], r[0]["fix"], r[0]["generic_edit"]) == (1, 1, 0)
    assert (r[1]["generic_edit"], r[1]["bot"]) == (1, 0)
