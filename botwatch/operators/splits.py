"""Train / validation / test splits.

Both splits are exact and repeatable on any partitioning, and neither sorts
the whole table: cut positions are found from counts (see ``ranking``).
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.operators.ranking import exact_segments, rows_at

SPLIT_NAMES = ("train", "validation", "test")


def chronological_split(df: DataFrame, time_col: str = "epoch_s", tiebreak_col: str = "seq",
                        train_fraction: float = 0.8, validation_fraction: float = 0.1,
                        split_col: str = "split", only: str | None = None) -> DataFrame:
    """Order rows by (time, tiebreak); the first floor(0.8N) are train, up to floor(0.9N) validation, rest test.

    Only the two rows at the cuts are looked up; each other row is compared with them, in a single scan. Rows equal in
    both order columns are whole copies, so which copy falls on which side of a cut does not matter. Rows without a time
    are left out. With ``only`` ('train', 'validation' or 'test'), just that part is returned, and its time range
    reaches the scan.
    """
    d, time, tie = df.filter(F.col(time_col).isNotNull()), F.col(time_col), F.col(tiebreak_col)
    cuts = rows_at(d, time_col, tiebreak_col, lambda n: [int(train_fraction * n), int((train_fraction + validation_fraction) * n)])
    if only:
        low, high = [None, *cuts][SPLIT_NAMES.index(only)], [*cuts, None][SPLIT_NAMES.index(only)]
        d = d.filter(time >= float(math.floor(low[0]))) if low else d
        d = d.filter(time < float(math.floor(high[0]) + 1)) if high else d

    divided = [(time == t) & tie.eqNullSafe(F.lit(s)) for t, s, copies in filter(None, cuts) if copies]
    if divided:  # a cut between copies of one row: these are numbered
        copy = F.row_number().over(Window.partitionBy(time_col, tiebreak_col).orderBy(time_col)) - 1
        d = d.filter(reduce(or_, divided)).withColumn("_copy", copy).unionByName(
            d.filter(~reduce(or_, divided)).withColumn("_copy", F.lit(0)))

    def before(cut: tuple | None) -> Column:
        if cut is None:
            return F.lit(True)
        t, s, copies = cut
        earlier = F.lit(False) if s is None else F.coalesce(tie < F.lit(s), F.lit(True))
        if copies:
            earlier = earlier | (tie.eqNullSafe(F.lit(s)) & (F.col("_copy") < copies))
        return (time < t) | ((time == t) & earlier)

    out = d.withColumn(split_col, F.when(before(cuts[0]), SPLIT_NAMES[0]).when(before(cuts[1]), SPLIT_NAMES[1])
                       .otherwise(SPLIT_NAMES[2])).drop("_copy")
    return out.filter(F.col(split_col) == only) if only else out


def stratified_split(df: DataFrame, label_col: str, id_col: str, seed: int = 42,
                     test_fraction: float = 0.1, split_col: str = "split") -> DataFrame:
    """Seeded split keeping class shares: ceil(0.1N) test rows, each class within one row of 0.1*N_c.

    Rows are ordered by a seeded 64-bit hash of ``id_col`` within each class
    and the first ``q_c`` of class ``c`` go to test. The quotas round each
    class's share down and hand the remaining rows to the largest remainders.
    The choice depends only on the id and the seed.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))

    def cuts(totals: dict) -> dict:
        n = sum(totals.values())
        scale = 10 ** 9
        num = round(test_fraction * scale)
        target = -(-n * num // scale)
        base = {g: c * num // scale for g, c in totals.items()}
        left = target - sum(base.values())
        order = sorted(totals, key=lambda g: (-(totals[g] * num % scale), str(g)))
        for g in order[:max(left, 0)]:
            base[g] += 1
        return {g: [q] for g, q in base.items()}

    d = df.withColumn("_h", h)
    seg = exact_segments(d, ["_h", id_col], F.shiftright(F.col("_h"), 48), cuts,
                         group_col=label_col, coarse_width=1024, segment_col="_seg")
    return seg.withColumn(split_col, F.when(F.col("_seg") == 0, "test").otherwise("train")).drop("_h", "_seg")
