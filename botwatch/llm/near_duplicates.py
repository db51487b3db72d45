"""Join documents whose word n-gram sets have a Jaccard similarity of 0.75 or more.

The join is exact. Each text becomes its set of hashed 5-word shingles, and texts
with equal sets are one class from then on.

1. *Which classes can have a partner?* In an order common to all sets (that of the
   hashes), two similar sets agree on many of their first elements. So only the first
   third of each set is compared, and a class stays only if others hold enough of it.
   An element that recurs within one batch of texts is settled there, so a passage
   found everywhere doesn't gather in one task.
2. *Join the obvious pairs.* Classes that agree on a minimum hash are compared with the
   group's first class, and linked ones are merged into components.
3. *Find the rest.* Similar sets share elements of their prefixes (common elements
   ordered last), and the nearer their sizes, the more. Where a class of one component
   shares enough with a larger component, it is compared with all sets of that. Classes
   of small components meet at the first element they share, so a set is sent to a few
   places, however many it is compared with.
4. *Families.* An element that many components hold (``HOT``) would bring together all
   their classes once for each such element. So hot elements are put last, too, and the
   prefixes are taken anew. Only sets that consist mostly of late elements still have some
   in their prefix, and then all others, too. Those that occur in one prefix form a family.
   Two of its sets that share another element meet there, as in step 3. The rest can only
   agree on late elements, so two sets that both hold many others aren't similar. Families
   are divided by the share of others, and only shares that can go together are compared.

Sets are compared through prefix trees. A block of sets, most frequent elements first,
forms a tree whose branches share what the sets have in common; a set is looked up by
walking the tree, summing the overlap once for each shared part, and leaving a branch as
soon as the elements that remain can't reach the similarity any more. All sets to look up
in a block walk its tree together. Blocks have a fixed size, and large groups take a grid
of blocks. A block reports which sets belong together, at most one link for each set,
however many of them are similar.

A text of fewer words than a shingle is one shingle of its own. Null texts and those
without words have an empty set and no links. Repeated rows and equal ids are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.components import connected_components
from botwatch.llm.hashing import Words, mixed, word_batches
from botwatch.llm.texts import WORD, read_documents, sent_if_small, small_batches, unused_name
from botwatch.session import materialize

SHINGLE = 5

#: Sets in one prefix tree, and sets looked up in it by one task.
BLOCK = 256

#: An element is common if so many classes hold it, or this share of them; the share bounds the number of such elements.
COMMON, COMMON_SHARE = 64, 1e-4

MIN_HASHES = 3

#: Kinds of rows in the search for first elements that several sets hold, and the buckets to which the elements are dealt.
DOCUMENT, MATCHES, ELEMENTS = range(3)
BUCKETS = 2048

PREFIX = "prefix array<long>, early long"

#: Steps by which the sets of a family are divided.
BANDS = 32

#: Components of at most so many sets are compared set by set, where two sets first agree.
SMALL = 8

#: Elements that more components hold come last in the common order; where that doesn't help, they are left to the families.
HOT = 16

#: How often prefixes are taken anew at most, and how many elements are put last.
REORDERINGS, LATE = 2, 4_000_000

#: Bytes of the table that says which of the sets looked up hold which elements of a tree.
HELD_BYTES = 32_000_000

_FACTORS = mixed(np.arange(1, SHINGLE + 2, dtype=np.uint64)) | np.uint64(1)
_SEEDS = mixed(np.arange(100, 100 + MIN_HASHES, dtype=np.uint64))


def similar(common: int | np.ndarray, a: int | np.ndarray, b: int | np.ndarray) -> bool | np.ndarray:
    """Whether sets of ``a`` and ``b`` elements with so many in common reach the similarity."""
    return 100 * common >= 75 * (a + b - common)


def prefix_size(n: int) -> int:
    """Similar sets agree on an element among so many first ones."""
    return n - (3 * n + 3) // 4 + 1


def least_shared(n: Column, low: Column, high: Column) -> Column:
    """How many prefix elements a set of ``n`` shares at least with a similar one of ``low`` to ``high``; null if none is similar.

    Sets with ``c`` elements in common share ``prefix - n + c`` of the prefix of either, or more. That is least
    for the smallest partner on one side and for the largest on the other.
    """
    low, high = F.greatest(low, F.ceil(n * 3 / 4)), F.least(high, F.floor(n * 4 / 3))
    own = F.ceil((n + low) * 3 / 7) - F.ceil(n * 3 / 4)
    other = F.ceil((n + high) * 3 / 7) - F.ceil(high * 3 / 4)
    return F.when(low <= high, F.greatest(F.least(own, other), F.lit(1)))


def wanted_matches(n: int) -> int:
    """How many more first elements than the prefix are compared, so that as many must agree."""
    return max(1, n // 10)


def shingle_sets(words: Words) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    h, out = words.hash, []
    runs = np.zeros(max(len(h) - SHINGLE + 1, 0), dtype=np.uint64)
    for k in range(SHINGLE):
        runs += h[k:k + len(runs)] * _FACTORS[k]
    runs = mixed(runs)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= SHINGLE:
            s = np.sort(runs[a:b - SHINGLE + 1])
            out.append(s[np.append(True, s[1:] != s[:-1])])
        elif b > a:
            out.append(mixed(np.sum(h[a:b] * _FACTORS[:b - a], keepdims=True) + _FACTORS[-1:] * np.uint64(b - a)))
        else:
            out.append(h[:0])
    return out


def _class_of(s: np.ndarray) -> np.uint64:
    """One number for a whole set."""
    return mixed(np.sum(mixed(s ^ _SEEDS[0]), keepdims=True) + np.uint64(len(s)))[0]


def _longs(values) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64))


def _first_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of three kinds, dealt to buckets.

    ``DOCUMENT``: key, set, number of shingles and id of a text. ``MATCHES``: a set, and how many of its first elements other
    sets of the batch hold. ``ELEMENTS``: the bucket's first elements of the batch, each with the set that holds it, or 0 and the
    number of sets (``holders``).
    """
    for batch in batches:
        texts = [s for _, _, words in word_batches(batch.column(2)) for s in shingle_sets(words)]
        names = [_class_of(s) for s in texts]
        yield _rows(DOCUMENT, batch.column(1), key=batch.column(0), set=_longs(names), n=pa.array([len(s) for s in texts], pa.int64()))
        sets = {name: s for name, s in zip(names, texts, strict=True) if len(s)}
        if not sets:
            continue
        firsts = [s[:prefix_size(len(s)) + wanted_matches(len(s)) - 1] for s in sets.values()]
        owner = np.repeat(np.fromiter(sets, dtype=np.uint64), [len(f) for f in firsts])
        found, place, n = np.unique(np.concatenate(firsts), return_inverse=True, return_counts=True)
        shared, no_id = n[place] > 1, batch.column(1).type
        settled, times = np.unique(owner[shared], return_counts=True)
        yield _rows(MATCHES, pa.nulls(len(settled), no_id), set=_longs(settled), n=pa.array(times.astype(np.int64)))

        only = np.zeros(len(found), dtype=np.uint64)
        only[place[~shared]] = owner[~shared]
        bucket = found % np.uint64(BUCKETS)
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        bounds = pa.array(np.append(starts, len(found)), pa.int32())
        lists = {name: pa.ListArray.from_arrays(bounds, _longs(x[order])) for name, x in (("elements", found), ("sets", only), ("holders", n))}
        yield _rows(ELEMENTS, pa.nulls(len(used), no_id), bucket=pa.array(used.astype(np.int32)), **lists)


def _rows(kind: int, ids: pa.Array, **columns: pa.Array) -> pa.RecordBatch:
    """Rows of one kind, with null in all columns not given."""
    n = len(ids)
    given = {"bucket": pa.array(np.arange(n, dtype=np.int32) % BUCKETS), "kind": pa.array(np.full(n, kind, dtype=np.int8)), "id": ids} | columns
    types = {"key": pa.int64(), "set": pa.int64(), "n": pa.int64()} | dict.fromkeys(("elements", "sets", "holders"), pa.list_(pa.int64()))
    names = ["bucket", "kind", "id", *types]
    return pa.RecordBatch.from_arrays([given[c] if c in given else pa.nulls(n, types[c]) for c in names], names=names)


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by bucket: documents as they are, how many first elements of a set others hold (``MATCHES``, in
    parts), and as ``key`` each element (``ELEMENTS``) of ``COMMON`` or more holders."""
    for rows in _whole_buckets(batches):
        lists = pa.array(rows.column("kind").to_numpy() == ELEMENTS)
        short = rows.select(["kind", "id", "key", "set", "n"])
        yield from short.filter(pa.compute.invert(lists)).to_batches()
        element, owner, n = (rows.filter(lists).column(c).combine_chunks().flatten().to_numpy() for c in ("elements", "sets", "holders"))
        if not len(element):
            continue
        order = np.argsort(element)
        element, owner, n = element[order], owner[order], n[order]
        starts = np.flatnonzero(np.append(True, element[1:] != element[:-1]))
        differ = np.append(False, (owner[1:] != owner[:-1]) & (element[1:] == element[:-1]))
        held = np.logical_or.reduceat(differ | (n > 1), starts)
        holders = np.add.reduceat(n, starts)
        sets, times = np.unique(owner[(n == 1) & np.repeat(held, np.diff(np.append(starts, len(element))))], return_counts=True)
        many, id_type = held & (holders >= COMMON), short.schema.field("id").type
        yield _rows(MATCHES, pa.nulls(len(sets), id_type), set=pa.array(sets), n=pa.array(times)).select(short.column_names)
        yield _rows(ELEMENTS, pa.nulls(int(many.sum()), id_type), key=pa.array(element[starts[many]]), n=pa.array(holders[many])).select(short.column_names)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by bucket as tables of one or more whole buckets."""
    waiting = []
    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        end = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        if waiting and len(bucket) and (end or waiting[-1].column("bucket")[-1].as_py() != bucket[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, end)])
            waiting = []
        elif end:
            yield pa.Table.from_batches([batch.slice(0, end)])
        if len(bucket):
            waiting.append(batch.slice(end))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _prefixes_of(sets: list[np.ndarray], common: np.ndarray) -> list[pa.Array]:
    """For each set its first elements, with those in ``common`` (sorted) after all others, and the number of the others."""
    prefixes, early = [], []
    for s in sets:
        late = common[np.minimum(np.searchsorted(common, s), len(common) - 1)] == s if len(common) else np.zeros(len(s), bool)
        prefixes.append(np.concatenate((s[~late], s[late]))[:prefix_size(len(s))])
        early.append(len(s) - int(late.sum()))
    return [_lists(prefixes), pa.array(early, pa.int64())]


def _full_sets(common: np.ndarray):
    """Each text's set with its prefix (common elements last) and its minimum hashes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, _, words in word_batches(batch.column(0)) for s in shingle_sets(words) if len(s)]
            if not sets:
                continue
            least = [[mixed(s ^ seed).min() for seed in _SEEDS] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [_longs([_class_of(s) for s in sets]), _lists(sets), *_prefixes_of(sets, common), _lists([np.array(x) for x in least])],
                names=["set", "elements", "prefix", "early", "least"])
    return rows


def _prefixes(common: np.ndarray):
    """The prefix of each set, for other common elements."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, values = batch.column(1).offsets.to_numpy(), batch.column(1).values.to_numpy().view(np.uint64)
            sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            if sets:
                yield pa.RecordBatch.from_arrays([batch.column(0), *_prefixes_of(sets, common)], names=["set", "prefix", "early"])
    return rows


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), _longs(np.concatenate(arrays)))


class PrefixTree:
    """Sets as paths of a tree, most frequent elements first; sets that begin alike share their path."""

    def __init__(self, names: list[int], sets: list[np.ndarray]) -> None:
        self.elements, place, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.rank = np.empty(len(n), dtype=np.int64)
        self.rank[np.argsort(-n, kind="stable")] = np.arange(len(n))
        paths = [np.sort(p) for p in np.split(self.rank[place], np.cumsum([len(s) for s in sets])[:-1])]
        order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.paths, self.names = [paths[i] for i in order], [names[i] for i in order]
        self.root = self._node(0, len(order), 0)

    def _node(self, low: int, high: int, depth: int) -> tuple:
        """(part shared from ``depth`` on, its end, smallest and largest set below, sets that end here, branches)."""
        first, last = self.paths[low], self.paths[high - 1]
        least = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:least] != last[depth:least])
        end = depth + int(differ[0]) if len(differ) else least
        sizes = [len(p) for p in self.paths[low:high]]
        at, ends, branches = low, [], []
        while at < high and len(self.paths[at]) == end:
            ends.append(self.names[at])
            at += 1
        while at < high:
            stop = at + 1
            while stop < high and self.paths[stop][end] == self.paths[at][end]:
                stop += 1
            branches.append(self._node(at, stop, end))
            at = stop
        return first[depth:end], end, min(sizes), max(sizes), ends, branches

    def similar_to(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Every similar pair: the index of one of ``sets``, and the name of a set in the tree."""
        at_once = max(1, HELD_BYTES // len(self.elements))
        found = [self._walk(sets[i:i + at_once], i) for i in range(0, len(sets), at_once)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _walk(self, sets: list[np.ndarray], offset: int) -> tuple[np.ndarray, np.ndarray]:
        held = np.zeros((len(self.elements), len(sets)), dtype=bool)
        for i, s in enumerate(sets):
            place = np.minimum(np.searchsorted(self.elements, s), len(self.elements) - 1)
            held[self.rank[place[self.elements[place] == s]], i] = True
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        probes, names = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        todo = [(self.root, np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64))]
        while todo:
            (part, end, smallest, largest, ends, branches), active, common = todo.pop()
            n = sizes[active]
            common = common + np.count_nonzero(held[part] if len(active) == len(sets) else held[part[:, None], active], axis=0)
            best = np.maximum(smallest, np.minimum(largest, n + end - common))  # the size below at which most could agree
            likely = (4 * n >= 3 * smallest) & (4 * largest >= 3 * n) & similar(np.minimum(common + best - end, n), n, best)
            active, common, n = active[likely], common[likely], n[likely]
            if not len(active):
                continue
            if ends:
                hits = active[similar(common, n, end)] + offset
                probes.append(np.repeat(hits, len(ends)))
                names.append(np.tile(np.array(ends, dtype=np.int64), len(hits)))
            todo += [(branch, active, common) for branch in branches]
        return np.concatenate(probes), np.concatenate(names)


def _together(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links ``a``-``b`` with at most one for each node: to the smallest node that it is connected with."""
    nodes, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = np.split(place, 2)
    least = np.arange(len(nodes))
    while True:
        before, lower = least, np.minimum(least[a], least[b])
        least = least.copy()
        np.minimum.at(least, a, lower)
        np.minimum.at(least, b, lower)
        least = least[least]
        if (least == before).all():
            break
    linked = least != np.arange(len(nodes))
    return nodes[linked], nodes[least[linked]]


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by block, each block's tree before the sets to look up in it."""
    block, tree, probes = None, ([], []), ([], [])

    def links() -> Iterator[pa.RecordBatch]:
        if tree[0] and probes[0]:
            found, names = PrefixTree(*tree).similar_to(probes[1])
            a, b = _together(np.array(probes[0], dtype=np.int64)[found], names)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("part", "row", "col")), strict=True))
        lists = batch.column("elements")
        bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        for i, (key, probe, name) in enumerate(zip(keys, batch.column("probe").to_pylist(), batch.column("set").to_pylist(), strict=True)):
            if key != block:
                yield from links()
                block, tree, probes = key, ([], []), ([], [])
            names, sets = probes if probe else tree
            names.append(name)
            sets.append(values[bounds[i]:bounds[i + 1]].copy())
    yield from links()


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect what is similar between the sets to look up (``probe``) and the others of each ``part``."""
    blocks = members.groupBy("part").agg(
        F.ceil(F.count_if(~F.col("probe")) / BLOCK).alias("rows"), F.ceil(F.count_if("probe") / BLOCK).alias("cols"))
    own = F.pmod(F.xxhash64("set"), F.when(F.col("probe"), F.col("cols")).otherwise(F.col("rows")))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("probe"), F.col("rows")).otherwise(F.col("cols")) - 1)
    placed = materialize(
        members.join(blocks.filter("rows > 0 AND cols > 0"), "part").withColumn("own", own).withColumn("other", F.explode(others))
        .select("part", "set", "probe", F.when(F.col("probe"), F.col("other")).otherwise(F.col("own")).alias("row"),
                F.when(F.col("probe"), F.col("own")).otherwise(F.col("other")).alias("col")))
    keys = ["part", "row", "col"]
    return (sets.select("set", "elements").join(sent_if_small(placed), "set")
            .repartition(*keys).sortWithinPartitions(*keys, "probe").mapInArrow(_look_up, "a long, b long"))


def _candidate_sets(docs: DataFrame, found: DataFrame, classes: DataFrame, text_col: str) -> tuple[DataFrame, np.ndarray]:
    """The full sets of classes of which others hold enough first elements, and the common elements."""
    limit = max(COMMON, COMMON_SHARE * classes.count())
    common = _sorted_elements(found.filter((F.col("kind") == ELEMENTS) & (F.col("n") >= limit)).select(F.col("key").alias("element")))
    wanted = F.greatest(F.floor(F.floor((3 * F.col("n") + 3) / 4) / 10), F.lit(1))
    likely = (found.filter(F.col("kind") == MATCHES).groupBy("set").agg(F.sum("n").alias("matches"))
              .join(classes, "set").filter(F.col("matches") >= wanted).select("key"))
    chosen = docs.join(sent_if_small(materialize(likely)), "key", "left_semi").select(text_col)
    sets = chosen.mapInArrow(_full_sets(common), f"set long, elements array<long>, {PREFIX}, least array<long>")
    return materialize(sets), common


def _sorted_elements(elements: DataFrame) -> np.ndarray:
    return np.sort(elements.toPandas()["element"].to_numpy(dtype=np.int64).view(np.uint64))


def _hot(held: DataFrame) -> DataFrame:
    """Elements of more than ``HOT`` components."""
    return held.select("element", "part").distinct().groupBy("element").agg(F.count("*").alias("parts")).filter(F.col("parts") > HOT)


def _reordered(sets: DataFrame, parts: DataFrame, common: np.ndarray) -> DataFrame:
    """The prefix of each ``set``, with elements last that many components hold in their prefixes."""
    prefixes = sets.select("set", "prefix", "early")
    for turn in range(REORDERINGS):
        held = prefixes.select("set", F.explode("prefix").alias("element")).join(parts.select("set", "part"), "set")
        hot = _hot(held)
        if turn:  # sets that still begin with hot elements consist mostly of them, so all their elements are counted
            mostly = materialize(held.join(hot, "element", "left_semi").select("set", "part").distinct())
            hot = _hot(sets.select("set", "elements").join(sent_if_small(mostly), "set").select("part", F.explode("elements").alias("element")))
        hot = hot.orderBy(F.desc("parts"), "element").select("element").limit(LATE)
        fresh = np.setdiff1d(_sorted_elements(hot), common)
        if not len(fresh) or len(common) + len(fresh) > LATE:
            break
        common = np.union1d(common, fresh)
        prefixes = materialize(sets.select("set", "elements").mapInArrow(_prefixes(common), f"set long, {PREFIX}"))
    return prefixes


def _families(held: DataFrame) -> DataFrame:
    """``part``, ``set`` and ``probe``: the sets connected by elements that they hold, dealt by their share of ``early`` ones.

    Two sets that share an early element meet elsewhere, unless that element is hot (``is_early``). Others agree on ``c`` late
    elements at most, and are similar only if their early ones are ``c / 3`` or fewer together. With a share of ``band / BANDS``
    or more, the one has at least ``c * band / (BANDS - band)``. The set with the larger share looks up the other.
    """
    least = materialize(held.groupBy("set", "early", "n").agg(F.min("element").alias("least"), F.bool_or("is_early").alias("is_early")))
    merged = connected_components(held.select("set", "element").join(least, "set").select(F.col("element").alias("a"), F.col("least").alias("b")).distinct())
    members = least.join(merged, F.col("least") == F.col("node"), "left").withColumn("family", F.coalesce("root", "least"))
    members = materialize(members.select("set", "family", "early", "n", "is_early", F.floor(F.col("early") * BANDS / F.col("n")).alias("own")))
    index = members.withColumn("band", F.col("own"))
    early, band = F.col("early"), F.col("band")
    probes = members.withColumn("band", F.explode(F.sequence(F.lit(0).cast("long"), "own"))).filter(
        3 * early * (BANDS - band) <= (F.col("n") - early) * (BANDS - 4 * band))
    hot = members.filter("is_early").withColumn("band", F.lit(-1).cast("long"))
    dealt = [d.select(F.xxhash64("family", "band").alias("part"), "set", F.lit(probe).alias("probe"))
             for d, probe in ((index, False), (hot, False), (probes, True), (hot, True))]
    return reduce(DataFrame.unionByName, dealt)


def _similar_sets(sets: DataFrame, common: np.ndarray) -> DataFrame:
    """``node`` and ``root`` for each set with a similar one."""
    keyed = sets.select("set", F.posexplode("least").alias("nth", "least"))
    firsts = keyed.groupBy("nth", "least").agg(F.min("set").alias("part"))
    pairs = keyed.join(firsts, ["nth", "least"]).filter("set <> part").select("part", "set").distinct()
    pairs = materialize(pairs)
    near = _links(pairs.withColumn("probe", F.lit(True)).unionByName(
        pairs.select("part", F.col("part").alias("set"), F.lit(False).alias("probe")).distinct()), sets)
    near = materialize(near)
    merged = connected_components(near)

    part = F.coalesce("root", "set")
    parts = materialize(sets.select("set", F.size("elements").alias("n")).distinct().join(merged, F.col("set") == F.col("node"), "left")
                        .select("set", "n", part.alias("part")))
    sizes = parts.groupBy("part").agg(F.count("*").alias("size"), F.min("n").alias("low"), F.max("n").alias("high"))
    prefixes = _reordered(sets, parts, common)
    held = prefixes.select("set", "early", F.posexplode("prefix").alias("place", "element")).join(parts.join(sizes, "part"), "set")
    holders = held.select("element", "part").distinct().groupBy("element").agg(F.count("*").alias("parts")).filter("parts > 1")
    held = materialize(held.join(holders, "element"))
    hot = held.filter(F.col("parts") > HOT).select("set", "element", "early", "n", (F.col("place") < F.col("early")).alias("is_early"))
    within = _links(_families(hot), sets)
    # Hot elements aren't counted where sets meet, so each set may share so many more.
    uncounted = materialize(hot.groupBy("set").agg(F.count("*").alias("hot")))
    held = held.filter(F.col("parts") <= HOT).join(sent_if_small(uncounted), "set", "left").withColumn("hot", F.coalesce("hot", F.lit(0)))
    ahead = F.expr("struct(other_size, other) > struct(size, part)")
    mine = held.select("element", "set", "n", "part", "size", "hot")
    there = held.select("element", F.col("part").alias("other"), F.col("size").alias("other_size"), F.col("set").alias("other_set"),
                        F.col("n").alias("other_n"), F.col("hot").alias("other_hot"), "low", "high")

    large = there.filter(F.col("other_size") > SMALL).drop("other_set", "other_n", "other_hot").distinct()
    shared = mine.join(large, "element").filter(ahead & least_shared(F.col("n"), F.col("low"), F.col("high")).isNotNull())
    probes = shared.groupBy("set", "other", "n", "hot", "low", "high").agg(F.count("*").alias("shared"))
    probes = materialize(probes.filter(F.col("shared") + F.col("hot") >= least_shared(F.col("n"), F.col("low"), F.col("high")))
                         .select(F.col("other").alias("part"), "set"))
    index = parts.select("part", "set").join(probes.select("part").distinct(), "part", "left_semi")
    rest = _links(probes.withColumn("probe", F.lit(True)).unionByName(index.select("part", "set", F.lit(False).alias("probe"))), sets)

    wanted = least_shared(F.col("n"), F.col("other_n"), F.col("other_n"))
    meetings = mine.join(there.filter(F.col("other_size") <= SMALL), "element").filter(ahead & wanted.isNotNull())
    meetings = materialize(meetings.groupBy("set", "other_set", "n", "other_n", "hot", "other_hot").agg(F.min("element").alias("part"), F.count("*").alias("shared"))
                           .filter(F.col("shared") + F.least("hot", "other_hot") >= wanted).select("part", "set", "other_set"))
    met = _links(meetings.select("part", "set", F.lit(True).alias("probe")).unionByName(
        meetings.select("part", F.col("other_set").alias("set"), F.lit(False).alias("probe"))).distinct(), sets)
    return connected_components(near.unionByName(rest).unionByName(met).unionByName(within))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key``, ``id``, ``n`` (shingles), ``root`` and ``component`` (smallest id reachable by links) for each document.

    ``key`` is a hash of the id and the text. ``root`` names the component itself, whatever its ids; it is null for a
    text without words.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    docs = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    short = f"kind byte, id {kind}, key long, set long, n long"
    dealt = docs.mapInArrow(_first_elements, f"bucket int, {short}, elements array<long>, sets array<long>, holders array<long>")
    found = materialize(dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_matches, short))
    rows = found.filter(F.col("kind") == DOCUMENT).select("key", "id", "set", "n")
    classes = materialize(rows.filter("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.min("key").alias("key"), F.min("n").alias("n")))
    linked = _similar_sets(*_candidate_sets(docs, found, classes, "text"))
    roots = classes.select("set", "id").join(linked, F.col("set") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set"))
    least = roots.groupBy("root").agg(F.min("id").alias("component"))
    named = roots.select("set", "root").join(least, "root").select(F.col("set").alias("of"), "root", "component")
    return (rows.join(named, (F.col("set") == F.col("of")) & (F.col("n") > 0), "left")
            .select("key", "id", "n", "root", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component, that of its smallest id; texts without words all stay.

    Only where the chosen row is repeated are whole rows shuffled, one from each partition.
    """
    key, extra, rows = (unused_name(docs, name) for name in ("key", "turn", "rows"))
    found = near_duplicate_components(docs, id_col, text_col).filter("n > 0")
    repeats = found.groupBy("root", "id", "key").agg(F.count("*").alias("rows"))
    first = F.min_by(F.struct("key", "rows"), F.struct(F.col("id").isNull(), "id", "key"))
    kept = materialize(repeats.groupBy("root").agg(first.alias("first")).select(F.col("first.key").alias(extra), F.col("first.rows").alias(rows)))
    keyed = docs.withColumn(key, F.xxhash64(id_col, text_col))
    has_words = F.coalesce(F.col(text_col).rlike(WORD), F.lit(False))

    def chosen(which: DataFrame) -> DataFrame:
        return keyed.filter(has_words).join(sent_if_small(which), F.col(key) == F.col(extra), "left_semi")

    once, repeated = chosen(kept.filter(F.col(rows) == 1)), chosen(kept.filter(F.col(rows) > 1)).dropDuplicates([key])
    return once.unionByName(repeated).unionByName(keyed.filter(~has_words)).select(*docs.columns)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its number of 5-word shingles and the smallest id among its near duplicates."""
    found = near_duplicate_components(read_documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
