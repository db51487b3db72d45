"""Archive jobs without a SQL statement, checked against plain-Python versions on the small tables."""

from __future__ import annotations

import hashlib
import math

import pandas as pd
import pytest

from botwatch.plans import evaluation, filters, reports, serving
from tests.scalar_hash import positions, shape

KEYWORDS = ["revert", "undo", "fix", "auto", "bot", "updated", "added"]


def keywords(comment):
    low = "" if comment is None else comment.lower()
    hits = [k for k in KEYWORDS if k in low]
    return " ".join(hits) if hits else "generic_edit"


def score(comment):
    k = keywords(comment).split()
    return 0.9 if "bot" in k else 0.5 if ("auto" in k or "updated" in k) else 0.2 if "fix" in k else 0.05


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def archive(request, data_root):
    folder = f"{data_root}/{request.param}"
    if not __import__("os").path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    we = pd.read_parquet(f"{folder}/wiki_edits.parquet")
    v = we[we.is_bot.notna() & we.epoch_s.notna()].sort_values("seq", kind="stable").reset_index(drop=True)
    v["username"] = v.username.map(none_if_nan)
    v["comment"] = v.comment.map(none_if_nan)
    v["title"] = v.title.map(none_if_nan)
    bots = sorted({u for u, b in zip(v.username, v.is_bot) if b and u is not None})
    filters_tbl = pd.read_parquet(f"{folder}/bot_filters.parquet")
    return {"folder": folder, "all": we, "valid": v, "bots": bots, "filters": filters_tbl}


def saved(archive, filter_id=1002):
    row = archive["filters"].set_index("filter_id").loc[filter_id]
    return int(row["size"]), int(row["hash_count"]), {i for i, b in enumerate(row["bit_array"]) if b}, row


def hits(key, m, k, bits):
    return all(p in bits for p in positions(key, m, k))


def test_bloom_build_and_probe(spark, archive):
    m, k = shape(len(archive["bots"]), 0.1)
    bits = {p for b in archive["bots"] for p in positions(b, m, k)}
    got = {r[0] for r in filters.bloom_build(spark, archive["folder"]).collect()}
    assert got == bits
    probe = {r["username"]: r["hit"] for r in filters.bloom_probe(spark, archive["folder"]).collect()}
    names = {"" if none_if_nan(u) is None else u for u in archive["all"].username}
    assert probe == {u: hits(u, m, k, bits) for u in names}
    assert all(probe[b] for b in archive["bots"])


def test_bloom_stats(spark, archive):
    v = archive["valid"]
    m, k = shape(len(archive["bots"]), 0.1)
    bits = {p for b in archive["bots"] for p in positions(b, m, k)}
    inserted = sum(1 for u, b in zip(v.username, v.is_bot) if b and u is not None)
    r = filters.bloom_stats(spark, archive["folder"]).collect()[0]
    assert (r["size"], r["hash_count"], r["inserted"], r["set_bits"]) == (m, k, inserted, len(bits))
    assert r["fp_probability"] == pytest.approx((1 - (1 - 1 / m) ** (k * inserted)) ** k)


def test_saved_filter_jobs(spark, archive):
    v = archive["valid"]
    m, k, bits, row = saved(archive)
    kept = sorted((s, "" if u is None else u) for s, u in zip(v.seq, v.username) if not hits(u, m, k, bits))
    got = sorted((r["seq"], r["username"] or "") for r in filters.drop_known_bots(spark, archive["folder"]).collect())
    assert got == kept
    rep = filters.bloom_error_report(spark, archive["folder"]).collect()[0]
    hit = [hits(u, m, k, bits) for u in v.username]
    tp = sum(h and b for h, b in zip(hit, v.is_bot))
    fp = sum(h and not b for h, b in zip(hit, v.is_bot))
    humans = int((~v.is_bot.astype(bool)).sum())
    assert (rep["tp"], rep["fp"], rep["human_edits"]) == (tp, fp, humans)
    merged = filters.merge_bloom_filters(spark, archive["folder"]).collect()[0]
    want = bits | {p for b in archive["bots"] for p in positions(b, m, k)}
    assert {i for i, b in enumerate(merged["bit_array"]) if b} == want
    saved_ins = 0 if pd.isna(row["inserted"]) else int(row["inserted"])
    assert merged["inserted"] == saved_ins + len(archive["bots"])


def test_import_and_theory(spark, archive):
    names = {"" if none_if_nan(u) is None else u for u in archive["all"].username}
    got = {(r["filter_id"], r["username"]): r["hit"] for r in filters.import_filter_probe(spark, archive["folder"]).collect()}
    for _, f in archive["filters"].iterrows():
        m, k = int(f["size"]), int(f["hash_count"])
        bits = {i for i, b in enumerate(f["bit_array"]) if b}
        for u in names:
            assert got[(f["filter_id"], u)] == hits(u, m, k, bits)
    theory = {r["filter_id"]: r for r in filters.filter_fp_vs_theory(spark, archive["folder"]).collect()}
    v = archive["valid"]
    bots = set(archive["bots"])
    humans = {u for u in v.username if u is not None} - bots
    for _, f in archive["filters"].iterrows():
        m, k = int(f["size"]), int(f["hash_count"])
        bits = {i for i, b in enumerate(f["bit_array"]) if b}
        r = theory[f["filter_id"]]
        assert r["bots_hit"] == sum(hits(b, m, k, bits) for b in bots)
        assert r["humans_hit"] == sum(hits(h, m, k, bits) for h in humans)
        assert r["humans"] == len(humans)


def split_of(v):
    order = v.sort_values(["epoch_s", "seq"], kind="stable").index
    n = len(v)
    split = pd.Series("test", index=v.index)
    split.loc[order[: int(0.8 * n)]] = "train"
    split.loc[order[int(0.8 * n): int(0.9 * n)]] = "validation"
    return split


def test_holdout_filter_evaluation(spark, archive):
    v = archive["valid"].copy()
    v["split"] = split_of(v)
    keys = sorted({u for u, b, s in zip(v.username, v.is_bot, v.split) if b and s == "train" and u is not None})
    m, k = shape(len(keys), 0.1)
    bits = {p for x in keys for p in positions(x, m, k)}
    t = v[v.split == "test"]
    pred = [hits(u, m, k, bits) for u in t.username]
    truth = list(t.is_bot.astype(bool))
    tp = sum(p and y for p, y in zip(pred, truth))
    fp = sum(p and not y for p, y in zip(pred, truth))
    fn = sum(y and not p for p, y in zip(pred, truth))
    r = evaluation.holdout_filter_evaluation(spark, archive["folder"]).collect()[0]
    assert (r["n"], r["m"], r["k"], r["tp"], r["fp"], r["fn"]) == (max(len(keys), 1), m, k, tp, fp, fn)


def cascade(v, key_of, bits, m, k):
    out = []
    for r in v.itertuples():
        key = key_of(r)
        s = score(r.comment)
        if hits(key, m, k, bits):
            out.append((int(r.seq), "blocked", s))
        elif s > 0.2:
            out.append((int(r.seq), "bot", s))
            bits.update(positions(key, m, k))
        else:
            out.append((int(r.seq), "human", s))
    return out


def test_adaptive_cascade_and_reports(spark, archive):
    v = archive["valid"]
    m, k, bits, row = saved(archive)
    want = cascade(v, lambda r: r.username, set(bits), m, k)
    got = sorted((r["seq"], r["decision"], r["score"]) for r in serving.adaptive_cascade(spark, archive["folder"]).collect())
    assert got == sorted(want)
    rep = serving.serve_final_report(spark, archive["folder"]).collect()[0]
    decisions = [d for _, d, _ in want]
    truth = list(v.is_bot.astype(bool))
    assert (rep["total"], rep["bots"], rep["humans"], rep["blocked"]) == (
        len(decisions), decisions.count("bot"), decisions.count("human"), decisions.count("blocked"))
    assert rep["filter_fp"] == sum(d == "blocked" and not y for d, y in zip(decisions, truth))
    metrics = serving.cascade_batch_metrics(spark, archive["folder"]).toPandas()
    tp = sum(d in ("blocked", "bot") and y for d, y in zip(decisions, truth))
    assert int(metrics.tp.sum()) == tp and int(metrics.blocked.sum()) == decisions.count("blocked")


def test_locked_out_accounts(spark, archive):
    v = archive["valid"]
    m, k, bits, _ = saved(archive)
    accounts = {}
    for r, (seq, decision, _) in zip(v.itertuples(), cascade(v, lambda r: r.username, set(bits), m, k), strict=True):
        accounts.setdefault(r.username or "", []).append((seq, decision, bool(r.is_bot)))
    want = {}
    for user, rows in accounts.items():
        blocked = [s for s, d, _ in rows if d == "blocked"]
        if blocked and not any(b for _, _, b in rows):
            want[user] = (len(rows), len(blocked), min(blocked), "score" if any(d == "bot" for _, d, _ in rows) else "filter")
    got = {r[0]: tuple(r[1:]) for r in reports.locked_out_accounts(spark, archive["folder"]).collect()}
    assert got == want


def test_filter_capacity_plan(spark, archive):
    v = archive["valid"]
    days = (v.received_at.max() - v.received_at.min()).total_seconds() / 86400
    rate = len(archive["bots"]) / days if days else None
    got = {r["filter_id"]: r for r in reports.filter_capacity_plan(spark, archive["folder"]).collect()}
    assert len(got) == len(archive["filters"])
    for _, f in archive["filters"].iterrows():
        m, k, n = int(f["size"]), int(f["hash_count"]), 0
        while (1 - (1 - 1 / m) ** (k * n)) ** k <= f["fp_rate"]:
            n += 1
        r = got[f["filter_id"]]
        assert r["capacity"] == n
        if pd.isna(f["inserted"]) or not rate:
            assert r["days_left"] is None
        else:
            assert r["days_left"] == pytest.approx(max(n - f["inserted"], 0) / rate)


def test_signature_cascade(spark, archive):
    v = archive["valid"].copy()
    last, gaps = {}, []
    for r in v.itertuples():
        gaps.append(None if r.title not in last else r.epoch_s - last[r.title])
        last[r.title] = r.epoch_s

    def sig(r, gap):
        size = ""
        if r.length is not None and r.length.get("old") is not None and r.length.get("new") is not None \
                and not pd.isna(r.length["old"]) and not pd.isna(r.length["new"]):
            size = str(int(r.length["new"]) - int(r.length["old"]))
        text = "|".join(["" if gap is None else f"{gap:.1f}", keywords(r.comment), r.title or "", size])
        return hashlib.sha256(text.encode()).hexdigest()

    v["sig"] = [sig(r, g) for r, g in zip(v.itertuples(), gaps)]
    m, k = shape(v[v.is_bot.astype(bool)].sig.nunique(), 0.1)
    want = cascade(v, lambda r: r.sig, set(), m, k)
    got = sorted((r["seq"], r["decision"]) for r in serving.signature_cascade(spark, archive["folder"]).collect())
    assert got == sorted((s, d) for s, d, _ in want)


def test_filter_saturation_report(spark, archive):
    v = archive["valid"].copy()
    m, k, bits, row = saved(archive)
    bits = set(bits)
    inserted = 0 if pd.isna(row["inserted"]) else int(row["inserted"])
    v["batch"] = pd.to_datetime(v.received_at).dt.tz_convert(None).dt.floor("5s")
    state = {}
    for r in v.itertuples():
        s = score(r.comment)
        if hits(r.username, m, k, bits):
            blocked = 1
        else:
            blocked = 0
            if s > 0.2:
                bits.update(positions(r.username, m, k))
                inserted += 1
        e, b, _, _ = state.get(r.batch, (0, 0, 0, 0))
        state[r.batch] = (e + 1 - blocked, b + blocked, inserted, len(bits) / m)
    got = serving.filter_saturation_report(spark, archive["folder"]).toPandas()
    got["batch_start"] = pd.to_datetime(got.batch_start)
    got = got.set_index("batch_start").sort_index()
    assert len(got) == len(state)
    for batch, (e, b, ins, fill) in state.items():
        r = got.loc[batch]
        assert (r.emitted, r.blocked, r.inserted) == (e, b, ins)
        assert r.fill_ratio == pytest.approx(fill)
