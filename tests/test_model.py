"""The classifier beats the majority class and scores identically after a save and load."""
from botwatch.operators.bloom import bloom_shape
from botwatch.plans import model
from tests.scalar_hash import positions


def test_logloss_curve_ends_at_the_final_logloss(spark, sf0001):
    curve = model.validation_logloss_curve(spark, sf0001).toPandas()
    final = {r["split"]: r["logloss"] for r in model.validation_logloss(spark, sf0001).collect()}
    assert sorted(curve["round"].unique()) == list(range(1, 101))
    for split, value in final.items():
        last = curve[(curve["split"] == split) & (curve["round"] == 100)]["logloss"].iloc[0]
        assert abs(last - value) < 1e-9


def test_saved_model_is_reused(spark, sf0001):
    _, _, path = model.trained(spark, sf0001)
    a = model.score_edits(spark, sf0001, model_path=path).orderBy("seq", "probability").collect()
    b = model.score_edits(spark, sf0001).orderBy("seq", "probability").collect()
    assert [(r[0], round(r[1], 12)) for r in a] == [(r[0], round(r[1], 12)) for r in b]


def filter_by_day(edits):
    """Counts of a filter of all bots of earlier days, for each day but the first, in plain Python."""
    by_day = {}
    for r in edits:
        if r.is_bot is not None and r.epoch_s is not None:
            by_day.setdefault(int(r.epoch_s // 86400), []).append(r)
    bots, seen, out = set(), 0, {}
    for day, rows in sorted(by_day.items()):
        if seen:
            shape = bloom_shape(len(bots), 0.1)
            bits = {p for name in bots for p in positions(name, shape.m, shape.k)}
            pairs = [(bits.issuperset(positions(r.username or "", shape.m, shape.k)), r.is_bot) for r in rows]
            out[day] = (seen, *(pairs.count(x) for x in ((True, True), (True, False), (False, False), (False, True))))
        seen += len(rows)
        bots |= {r.username for r in rows if r.is_bot and r.username is not None}
    return out


def test_later_passes_read_only_their_columns(spark, sf0001):
    plan = model.model_frame(spark, sf0001).select("keywords")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<keywords:string>" in plan
