"""Odd inputs: text after a payload, empty filter tables, no training bots, clusters without shared storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from botwatch import session
from botwatch.plans import evaluation, filters
from botwatch.sources.feed import parse_payloads


def test_text_after_a_payload_is_malformed(spark):
    """Made-up payloads, some deliberately corrupted."""
    good = '{"title":"A","bot":true,"timestamp":1}'
    rows = [(good,), (good + " ",), (good + "] garbage",), (good + " garbage",), (good + ",1",), (good + ",",), (good + "]",)]
    got = parse_payloads(spark.createDataFrame(rows, "payload string")).select("reason").collect()
    assert [r.reason for r in got] == [None, None] + ["malformed_json"] * 5


def test_no_saved_filters_give_no_rows(spark, sf0001, tmp_path):
    for name in ("wiki_edits", "bot_filters"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").filter("true" if name == "wiki_edits" else "false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert filters.import_filter_probe(spark, str(tmp_path)).count() == 0


def test_filter_without_bots_reports_one_key(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/wiki_edits.parquet").filter("NOT is_bot").write.parquet(f"{tmp_path}/wiki_edits.parquet")
    assert evaluation.holdout_filter_evaluation(spark, str(tmp_path)).first().n == 1


def test_filters_are_listed_without_any_names(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/bot_filters.parquet").write.parquet(f"{tmp_path}/bot_filters.parquet")
    spark.read.parquet(f"{sf0001}/wiki_edits.parquet").filter("username IS NULL").write.parquet(f"{tmp_path}/wiki_edits.parquet")
    rows = filters.filter_fp_vs_theory(spark, str(tmp_path)).collect()
    assert len(rows) == 5 and all((r.bots, r.humans, r.observed_fp) == (0, 0, None) for r in rows)


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    monkeypatch.setattr(session, "_has_checkpoint", lambda spark: False)
    with pytest.raises(ValueError, match="share"):
        session.work_dir(SimpleNamespace(sparkContext=SimpleNamespace(master="spark://host:7077")), "run")
