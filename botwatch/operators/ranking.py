"""Exact positional cuts and running totals without a global sort.

An unpartitioned window puts every row in one task. Instead, rows are counted
per ordered bucket, the small bucket table gets running offsets (itself in two
levels: coarse buckets, then buckets within each coarse bucket), and only the
few buckets that contain a cut position are ranked row by row. Every other
row learns its side of each cut from its bucket alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Seconds in the spans by which times are counted, from days to single seconds.
SPANS = (86_400, 300, 1)


def running_before(table: DataFrame, order_col: str, value_cols: Sequence[str],
                   partition_cols: Sequence[str] = (), coarse: Column | None = None) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over strictly earlier rows of the same partition.

    ``table`` is already aggregated (one row per partition and ``order_col``).
    ``coarse`` maps ``order_col`` to a coarser, order-preserving bucket; its
    totals get prefix sums first so no window spans the whole table.
    """
    pc = list(partition_cols)
    if coarse is None:
        coarse = F.lit(0)
    t = table.withColumn("_coarse", coarse)
    ct = t.groupBy(*pc, "_coarse").agg(*[F.sum(v).alias(f"_ct_{v}") for v in value_cols])
    w1 = Window.partitionBy(*pc).orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    ct = ct.select(*pc, "_coarse",
                   *[F.coalesce(F.sum(f"_ct_{v}").over(w1), F.lit(0)).alias(f"_cb_{v}") for v in value_cols])
    w2 = (Window.partitionBy(*pc, "_coarse").orderBy(order_col)
          .rowsBetween(Window.unboundedPreceding, -1))
    t = t.select("*", *[F.coalesce(F.sum(v).over(w2), F.lit(0)).alias(f"_fb_{v}") for v in value_cols])
    ct = ct.select(*[F.col(c).alias(f"_k_{c}") for c in pc], F.col("_coarse").alias("_k_coarse"),
                   *[F.col(f"_cb_{v}") for v in value_cols])
    cond = F.col("_coarse") == F.col("_k_coarse")
    for c in pc:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    out = t.join(ct, cond, "inner").drop(*[f"_k_{c}" for c in pc], "_k_coarse")
    for v in value_cols:
        out = out.withColumn(f"{v}_before", (F.col(f"_cb_{v}") + F.col(f"_fb_{v}")).cast("bigint"))
    return out.drop("_coarse", *[f"_cb_{v}" for v in value_cols], *[f"_fb_{v}" for v in value_cols])


def running_totals(table: DataFrame, order_col: str, value_cols: Sequence[str],
                   coarse: Column, prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over this and all earlier rows of ``table``."""
    out = running_before(table, order_col, value_cols, coarse=coarse)
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", (F.col(f"{v}_before") + F.col(v)).cast("bigint")).drop(f"{v}_before")
    return out


def exact_segments(df: DataFrame, order_cols: Sequence[str], bucket: Column,
                   cuts: Callable[[dict], dict], group_col: str | None = None,
                   coarse_width: int = 4096, segment_col: str = "segment") -> DataFrame:
    """Number each row's segment: how many cut positions lie at or before its rank.

    Rows are ranked by ``order_cols`` within ``group_col`` (0-based). ``bucket``
    must be an integer expression that never decreases along that order.
    ``cuts`` receives ``{group: row count}`` and returns ``{group: [cut, ...]}``;
    a row at rank ``r`` gets segment ``#{cut <= r}``. Rows that share every
    order column are interchangeable, so their relative order is arbitrary.
    """
    g = F.col(group_col) if group_col else F.lit(0)
    d = df.withColumn("_g", g).withColumn("_b", bucket.cast("bigint"))
    counts = d.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("n")).cache()
    hist = running_before(counts, "_b", ["n"], ["_g"],
                          coarse=F.floor(F.col("_b") / F.lit(coarse_width)))
    hist = hist.cache()
    totals = {r["_g"]: int(r["n"]) for r in hist.groupBy("_g").agg(F.sum("n").alias("n")).collect()}
    wanted = cuts(totals)
    conds = [F.col("_g").eqNullSafe(F.lit(gv)) & (F.col("n_before") <= F.lit(t)) & (F.lit(t) < F.col("n_before") + F.col("n"))
             for gv, ts in wanted.items() for t in ts if t < totals.get(gv, 0)]
    found = []
    if conds:
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        found = hist.filter(cond).select("_g", "_b", "n_before", "n").collect()
    hist.unpersist()
    counts.unpersist()

    boundaries = []  # (group, bucket or None, offset within bucket)
    for gv, ts in wanted.items():
        for t in ts:
            if t >= totals.get(gv, 0):
                boundaries.append((gv, None, None))
                continue
            row = next(r for r in found if r["_g"] == gv and r["n_before"] <= t < r["n_before"] + r["n"])
            boundaries.append((gv, int(row["_b"]), int(t - row["n_before"])))

    seg = F.lit(0)
    for gv, b, r in boundaries:
        if b is None:
            before = F.lit(True)
        else:
            before = (F.col("_b") < F.lit(b)) | ((F.col("_b") == F.lit(b)) & (F.col("_r") < F.lit(r)))
        seg = seg + F.when(F.col("_g").eqNullSafe(F.lit(gv)) & ~before, F.lit(1)).otherwise(F.lit(0))

    edge = [(gv, b) for gv, b, _ in boundaries if b is not None]
    if edge:
        in_edge = None
        for gv, b in set(edge):
            c = F.col("_g").eqNullSafe(F.lit(gv)) & (F.col("_b") == F.lit(b))
            in_edge = c if in_edge is None else (in_edge | c)
        w = Window.partitionBy("_g", "_b").orderBy(*order_cols)
        ranked = d.filter(in_edge).withColumn("_r", F.row_number().over(w) - 1)
        rest = d.filter(~in_edge).withColumn("_r", F.lit(None).cast("int"))
        d = ranked.unionByName(rest)
    else:
        d = d.withColumn("_r", F.lit(None).cast("int"))
    return d.withColumn(segment_col, seg.cast("int")).drop("_g", "_b", "_r")


def rows_at(df: DataFrame, time_col: str, tiebreak_col: str, ranks: Callable[[int], Sequence[int]]) -> list[tuple | None]:
    """The rows at some 0-based ranks by (time, tiebreak): both values, and how many copies of the row rank before it.

    ``ranks`` receives the number of rows. A rank beyond the last row gives None. Rows are counted by day, then only in
    the days wanted by shorter spans, so few counts exist at a time and only single seconds are sorted.
    """
    time = F.col(time_col)
    wanted: list[tuple[int, int]] = []  # (span that holds the rank, rank within the span)
    rows, wider = df.select(time_col, tiebreak_col), None
    for width in SPANS:
        counts = sorted(tuple(r) for r in rows.groupBy(F.floor(time / width).cast("bigint")).count().collect())
        if wider is None:
            total = sum(n for _, n in counts)
            places = ranks(total)
            wanted = [(0, r) for r in places if r < total]
            if not wanted:
                return [None] * len(places)
        found = []
        for span, rank in wanted:
            for b, n in counts:
                if wider is not None and b * width // wider != span:
                    continue
                if rank < n:
                    found.append((b, rank))
                    break
                rank -= n
        wanted, wider = found, width
        rows = df.select(time_col, tiebreak_col).filter(reduce(or_, [(time >= float(b * width)) & (time < float((b + 1) * width)) for b, _ in wanted]))
    second, order = F.floor(time).cast("bigint"), [time_col, tiebreak_col]
    w = Window.partitionBy(second).orderBy(*order)
    ranked = rows.select(*order, second.alias("_b"), (F.row_number().over(w) - 1).alias("_r"), (F.rank().over(w) - 1).alias("_first"))
    hits = {(r["_b"], r["_r"]): (r[0], r[1], r["_r"] - r["_first"])
            for r in ranked.filter(reduce(or_, [(F.col("_b") == b) & (F.col("_r") == r) for b, r in wanted])).collect()}
    inside = iter(wanted)
    return [hits[next(inside)] if r < total else None for r in places]
