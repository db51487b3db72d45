import random

from botwatch.operators.bloom import BloomShape, build_words
from botwatch.operators.cascade import cascade_decisions
from tests.scalar_hash import positions

SCHEMA = "seq bigint, username string, score double"


def sequential(rows, seed, m, k, threshold=0.2):
    bits = {p for s in seed for p in positions(s, m, k)}
    out = []
    for seq, user, score in sorted(rows, key=lambda r: r[0]):
        ps = positions(user, m, k)
        if all(p in bits for p in ps):
            out.append((seq, "blocked"))
        elif score > threshold:
            out.append((seq, "bot"))
            bits.update(ps)
        else:
            out.append((seq, "human"))
    return sorted(out)


def run(spark, rows, seed, shape):
    seed_words = build_words(spark.createDataFrame([(s,) for s in seed], "u string"), "u", shape) if seed else None
    df = spark.createDataFrame(rows, SCHEMA)
    got = cascade_decisions(df, "username", "score", seed_words, shape).collect()
    return sorted((r["seq"], r["decision"]) for r in got)


def test_example_sequence(spark):
    rows = [(0, "u0", 0.1), (1, "u1", 0.1), (2, "u1", 0.9), (3, "u1", 0.1), (4, "u2", 0.2)]
    got = run(spark, rows, ["u0"], BloomShape(4099, 3))
    assert [d for _, d in got] == ["blocked", "human", "bot", "blocked", "human"]


def test_copies_after_a_bot_are_blocked(spark):
    rows = [(1, "a", 0.9), (1, "a", 0.9), (2, "b", 0.1), (2, "b", 0.1)]
    assert run(spark, rows, [], BloomShape(1009, 3)) == [(1, "blocked"), (1, "bot"), (2, "human"), (2, "human")]


def test_equals_sequential_loop_with_collisions(spark):
    rnd = random.Random(11)
    for trial in range(4):
        m, k = rnd.choice([(13, 2), (31, 3), (64, 2), (257, 4)])
        users = [f"u{i}" for i in range(25)] + [None, ""]
        rows = []
        for seq in range(120):
            r = (seq, rnd.choice(users), rnd.choice([0.05, 0.2, 0.5, 0.9]))
            rows.append(r)
            if rnd.random() < 0.08:
                rows.append(r)
        seed = rnd.sample(users[:25], 3)
        want = sequential(rows, seed, m, k)
        assert run(spark, rows, seed, BloomShape(m, k)) == want


def test_tiebreak_orders_rows_sharing_seq(spark):
    rnd = random.Random(17)
    for m, k in [(13, 2), (61, 3)]:
        rows, seq = [], 0
        for _ in range(150):
            seq += rnd.randint(0, 1)  # about half of the rows share their seq with the previous one
            rows.append((seq, rnd.choice([f"u{i}" for i in range(12)]), rnd.choice([0.05, 0.9, 0.9])))
        ranked = [(s, u, sc, i, i) for i, (s, u, sc) in enumerate(rows)]
        want = []
        bits = set()
        for s, u, sc, i, _ in ranked:
            ps = positions(u, m, k)
            if all(p in bits for p in ps):
                want.append((i, "blocked"))
            elif sc > 0.2:
                want.append((i, "bot"))
                bits.update(ps)
            else:
                want.append((i, "human"))
        df = spark.createDataFrame(ranked, SCHEMA + ", rank bigint, row_id bigint")
        got = cascade_decisions(df, "username", "score", None, BloomShape(m, k), tiebreak="rank", carry=("row_id",)).collect()
        assert sorted((r["row_id"], r["decision"]) for r in got) == want


def test_large_filters_are_decided_alike(spark):
    """A filter of a billion bits takes no more room than its set bits."""
    rows = [(0, "u1", 0.9), (1, "u1", 0.1), (2, None, 0.1), (3, "", 0.9), (4, None, 0.1), (5, "seeded", 0.9)]
    want = ["bot", "blocked", "human", "bot", "blocked", "blocked"]
    assert [d for _, d in run(spark, rows, ["seeded"], BloomShape(10**9, 7))] == want
