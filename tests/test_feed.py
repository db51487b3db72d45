import json

from botwatch.sources.feed import parse_edits, parse_payloads, payload_lines, quarantine, sample_lines

# Feed lines made up for the tests, including broken and protocol lines.
LINES = [
    'data: {"title":"A","bot":false,"timestamp":100}',
    'data: {"title":null,"bot":true,"timestamp":100}',
    'data: {"title":"A","bot":true,"timestamp":100,"length":{"new":4}}',
    'data: {"title":"A","bot":null,"timestamp":100}',
    'data: {"bot":true,"timestamp":100}',
    'data: {"title":"A","bot":true}',
    "data: {bad",
    "data: [1]",
    "data: 5",
    "data: {'title':'A','bot':true,'timestamp':1}",
    'data: {"title":"A","bot":"true","timestamp":1}',
    'data: {"title":"A","bot":true,"timestamp":"12"}',
    'data: {"title":"A","bot":true,"timestamp":1} trailing',
    'data: {"title":5,"bot":true,"timestamp":1}',
    'data: {"title":"Caf\\u00e9","user":null,"comment":" spaced ","bot":true,"timestamp":1.5,"length":{"old":3,"new":9}}',
    'data:{"title":"A","bot":true,"timestamp":1}',
    "event: message",
    ":ok",
    "",
    'id: [{"offset":1}]',
]


def python_reason(payload):
    try:
        o = json.loads(payload)
    except ValueError:
        return "malformed_json"
    if not isinstance(o, dict):
        return "not_object"
    if "title" not in o or not (o["title"] is None or isinstance(o["title"], str)):
        return "missing_title"
    if not isinstance(o.get("bot"), bool):
        return "bad_bot"
    ts = o.get("timestamp")
    if isinstance(ts, bool) or not isinstance(ts, (int, float)):
        return "bad_timestamp"
    return None


def frame(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_id bigint, value string")


def test_payload_prefix(spark):
    got = payload_lines(frame(spark)).select("line_id").collect()
    assert [r[0] for r in got] == list(range(15))


def test_reasons_match_python_json(spark):
    p = parse_payloads(payload_lines(frame(spark))).select("line_id", "payload", "reason").collect()
    for r in p:
        assert r["reason"] == python_reason(r["payload"]), r


def test_parsed_fields(spark):
    rows = {r["line_id"]: r for r in parse_edits(payload_lines(frame(spark))).collect()}
    assert sorted(rows) == [0, 1, 2, 14]
    assert (rows[0]["username"], rows[0]["comment"], rows[0]["length_old"]) == ("", "", None)
    assert rows[1]["title"] is None and rows[1]["is_bot"] is True
    assert (rows[2]["length_old"], rows[2]["length_new"]) == (None, 4)
    r = rows[14]
    assert (r["title"], r["username"], r["comment"], r["epoch_s"], r["length_old"], r["length_new"]) == \
        ("Café", None, " spaced ", 1.5, 3, 9)


def test_parsed_plus_quarantined_is_all_payloads(spark):
    p = payload_lines(frame(spark))
    assert parse_edits(p).count() + quarantine(p).count() == p.count()


def test_sample_is_repeatable_and_partition_free(spark):
    df = spark.range(0, 20000).selectExpr("id AS line_id", "concat('data: ', id) AS value")
    a = {r[0] for r in sample_lines(df, 0.2, 42).select("line_id").collect()}
    b = {r[0] for r in sample_lines(df.repartition(7), 0.2, 42).select("line_id").collect()}
    c = {r[0] for r in sample_lines(df, 0.2, 43).select("line_id").collect()}
    assert a == b and a != c
    assert abs(len(a) - 4000) <= 4 * (0.16 * 20000) ** 0.5
