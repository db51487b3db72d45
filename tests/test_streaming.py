"""Streams equal the batch jobs on the same small tables, across batches and a restart."""

import datetime as dt
import json
import random
import threading
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from botwatch.operators.bloom import BloomShape, artifact_row, build_words
from botwatch.functions import edit_size, formatted_time
from botwatch.plans import features, feed, filters, serving
from botwatch.sources.tables import read_table
from botwatch.sources.tables import WIKI_EDITS_SCHEMA
from botwatch.streaming import jobs
from botwatch.streaming.versions import GrowingTable
from tests.conftest import assert_same_rows

NOW = {"availableNow": True}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A small archive made up for the tests: copies, late rows, null titles and users, hot titles."""
    rnd = random.Random(21)
    folder = str(tmp_path_factory.mktemp("tables"))
    users = ["SweepBot", "LinkBot", "alice", "bob", None, ""]
    titles = ["Hot", "Hot", "Hot", "Other", None, "hot", "Ünï"]
    comments = ["Bot: updated links", "fix typo", "Automatic update", "copyedit", None, ""]
    rows, seq, t0 = [], 1000, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for i in range(400):
        seq += rnd.randint(1, 4) * 1_000_000
        arrived = t0 + dt.timedelta(microseconds=seq // 100)
        epoch = float(int(arrived.timestamp()) - rnd.choice([0, 0, 0, 30, 4000]))
        user = rnd.choice(users)
        bot = None if rnd.random() < 0.03 else (user in ("SweepBot", "LinkBot"))
        r = (seq, arrived, i, "w", "edit", 0, rnd.choice(titles), user, bot,
             None if rnd.random() < 0.03 else epoch, rnd.choice(comments), False,
             None if rnd.random() < 0.1 else {"old": rnd.choice([None, 10]), "new": 12})
        rows.append(r)
        if rnd.random() < 0.05:
            rows.append(r)
    spark.createDataFrame(rows, WIKI_EDITS_SCHEMA).write.parquet(f"{folder}/wiki_edits.parquet")
    shape = BloomShape(64, 2)
    words = build_words(spark.createDataFrame([("LinkBot",)], "u string"), "u", shape)
    art = artifact_row(spark, words, shape, 0.1, 1).select(
        F.lit(1002).cast("bigint").alias("filter_id"), F.current_timestamp().alias("created_at"), "*")
    art.write.parquet(f"{folder}/bot_filters.parquet")
    lines, t = [], t0
    for i in range(600):
        t += dt.timedelta(seconds=rnd.randint(1, 20))
        kind = rnd.random()
        if kind < 0.5:
            payload = {"title": rnd.choice(["Hot", "Other", None, "Ünï"]), "user": rnd.choice(["LinkBot", "alice", ""]),
                       "bot": rnd.choice([True, False]), "timestamp": int(t.timestamp()) - rnd.choice([0, 90]),
                       "comment": rnd.choice(comments), "length": {"old": 10, "new": rnd.randint(0, 40)}}
            if rnd.random() < 0.1:
                payload.pop("user")
            value = "data: " + json.dumps(payload)
        elif kind < 0.6:
            value = rnd.choice(["data: {'title': 'x'}", 'data: {"title":"A","bot":"true","timestamp":1}',
                                "data: [1]", 'data: {"title":"A","bot":true,"timestamp":1} x', "data:{}"])
        else:
            value = rnd.choice(["event: message", ":ok", "", 'id: [{"offset":1}]'])
        lines.append((i, t, value))
    spark.createDataFrame(lines, "line_id bigint, received_at timestamp, value string").write.parquet(
        f"{folder}/change_lines.parquet")
    return folder


def test_stream_title_interval_survives_restart(spark, tables):
    got = jobs.stream_title_interval(spark, tables, trigger=NOW, restart_after=1)
    assert_same_rows(got.toPandas(), features.title_interval(spark, tables).toPandas())


def test_stream_cascade_equals_batch(spark, tables):
    got = jobs.stream_cascade(spark, tables, trigger=NOW)
    assert_same_rows(got.toPandas(), serving.adaptive_cascade(spark, tables).toPandas())


def test_stream_drop_known_bots_equals_batch(spark, tables):
    got = jobs.stream_drop_known_bots(spark, tables, trigger=NOW)
    assert_same_rows(got.toPandas(), filters.drop_known_bots(spark, tables).toPandas())


def test_stream_running_counts(spark, tables):
    got = jobs.stream_running_counts(spark, tables, trigger=NOW).toPandas()
    want = features.class_distribution(spark, tables).select(
        "total", F.col("bot_edits").alias("bots"), F.col("human_edits").alias("humans")).toPandas()
    assert_same_rows(got, want)


def test_stream_edit_lines_keeps_every_line(spark, tables, tmp_path):
    lines = read_table(spark, tables, "change_lines")
    assert_same_rows(jobs.stream_edit_lines(spark, tables, trigger=NOW).toPandas(), lines.toPandas())
    lines.limit(0).write.parquet(f"{tmp_path}/change_lines.parquet")
    assert jobs.stream_edit_lines(spark, str(tmp_path), trigger=NOW).count() == 0
    assert jobs.stream_parse_edits(spark, str(tmp_path), trigger=NOW).count() == 0


def test_stream_until_count_stops_at_a_window(spark, tables):
    counts = features.batch_counts(spark, tables).orderBy("batch_start").collect()
    limit = counts[len(counts) // 2]["cum_total"] - 1
    got = jobs.stream_until_count(spark, tables, limit=limit, trigger=NOW).collect()[0]
    done = [r for r in counts if r["cum_total"] - r["total"] < limit]
    assert (got["batches"], got["total"], got["last_batch_start"]) == \
        (len(done), sum(r["total"] for r in done), done[-1]["batch_start"])


def test_stream_parse_edits_equals_batch(spark, tables):
    got = jobs.stream_parse_edits(spark, tables, trigger=NOW)
    assert_same_rows(got.toPandas(), feed.parse_edits(spark, tables).toPandas())


def test_growing_table_stays_small_and_repeats_batches(spark, tmp_path):
    def summed(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def addition(i):
        return spark.createDataFrame([(i % 3, i)], "k long, n long")

    table = GrowingTable(spark, str(tmp_path), "k long, n long", summed, addition(2), every=4)
    total = {2: 2}
    for i in range(18):
        assert {r.k: r.n for r in table.before(i).collect()} == total
        table.add(i, addition(i))
        if i % 5 == 0:  # as after a failure
            assert {r.k: r.n for r in table.before(i).collect()} == total
            table.add(i, addition(i))
        total[i % 3] = total.get(i % 3, 0) + i
        if i == 9:  # as after a restart
            table = GrowingTable(spark, str(tmp_path), "k long, n long", summed, addition(2), every=4)
    assert {r.k: r.n for r in table.before(18).collect()} == total
    assert len([*tmp_path.glob("*/batch_id=*")]) < 12
