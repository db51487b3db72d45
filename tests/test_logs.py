from botwatch.sources.logs import TRAINING_LOG_SCHEMA, read_log, write_log

# Log rows made up for the tests: awkward comments and titles.
ROWS = [
    ("T, with comma", "user", 1.5, True, None, 'say "hi", ok', 3, "2024-01-01 00:00:01"),
    ("Multi\nline", None, 1772410229.0, False, 0.0, "line one\nline two\r\nthree", None, "2026-03-02 00:10:29"),
    ("  spaced  ", "Ünïcødé", 0.1, True, -3.0, "  lead and trail  ", -5, "1970-01-01 00:00:00"),
    (None, "", 2.0, False, 1e7, "", 0, "1970-01-01 00:00:02"),
    ("#hash", "q\"uote", 3.0, True, 5.0, '"', 1, "1970-01-01 00:00:03"),
]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, TRAINING_LOG_SCHEMA)
    path = str(tmp_path / "log")
    write_log(df, path, TRAINING_LOG_SCHEMA)
    back = sorted(read_log(spark, path, TRAINING_LOG_SCHEMA).collect(), key=lambda r: r["timestamp"])
    want = sorted(ROWS, key=lambda r: r[2])
    for got, exp in zip(back, want):
        exp = tuple(None if v == "" else v for v in exp)
        assert tuple(got) == exp
    assert len(back) == len(ROWS)
