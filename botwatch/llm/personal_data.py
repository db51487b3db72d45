"""Find personal data: known formats first, then identifiers that stand where those stand.

Emails, IP addresses, card numbers and phone numbers are found by their formats.
They are the seeds of a bootstrapped search. The word before an identifier is a
lexical pattern. Patterns and identifier-like strings (with a digit) form a graph:
a pattern is as reliable for a kind of data as the share of its strings known to be
of that kind, and a string is as likely of a kind as its patterns make it together.
After some rounds, strings that reliable patterns point to are reported too.

Only SQL functions run here. Just the strings and the words before them are
shuffled, summed up before they are, so a frequent word is no burden for one task.

Null and empty texts have no spans. Repeated rows are searched one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm.spans import pattern_matches
from botwatch.llm.texts import read_documents, sent_if_small
from botwatch.session import materialize

#: The formats, with groups that never backtrack, so that a long run of digits or dots needs no deep recursion,
#: and no attempts to start within a run that has failed from its start.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Strings that may be identifiers: at least six characters with a digit.
CANDIDATE = r"(?<![^\s\"'(<>,;])(?=[^\s\"'()<>,;0-9]*+[0-9])[^\s\"'()<>,;]{6,}+"

ROUNDS = 3
MIN_SEEDS = 3
RELIABLE = 0.75
CONTEXT_CHARS = 60


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit of card numbers: every second digit from the right counts double."""
    def worth(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * (1 + i % 2)
        return n - F.when(n > 9, 9).otherwise(0)

    each = F.transform(F.split(F.reverse(digits), ""), worth)
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: (
            (F.length(F.regexp_replace(part, "^0+", "")) <= 3) & (F.right(F.concat(F.lit("000"), part), F.lit(3)).cast("int") <= 255)))
    if kind == "card":
        return F.when(n.between(16, 19), passes_luhn(_digits(value))).otherwise(False)
    return n.between(8, 15) if kind == "phone" else F.lit(True)


def known_formats(text: Column) -> Column:
    """A struct with the valid spans of each format."""
    def valid(kind: str) -> Column:
        return F.filter(pattern_matches(text, FORMATS[kind]), lambda s: _valid(kind, s["value"]))

    return F.struct(*[valid(kind).alias(kind) for kind in FORMATS])


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def _word_before(text: Column, start: Column) -> Column:
    begin = F.greatest(start - CONTEXT_CHARS, F.lit(0))
    return F.lower(F.regexp_extract(F.substr(text, begin + 1, start - begin), r"(\p{L}+)[^\p{L}\p{N}]*$", 1))


def contextual_strings(docs: DataFrame) -> DataFrame:
    """``key``, ``kind`` (null: not of a known format), ``start``, ``end``, ``value`` and the word before (``pattern``).

    ``docs`` has ``key``, ``text`` and ``found`` (see ``known_formats``).
    """
    seeds = F.concat(*[_named(F.col(f"found.{kind}"), kind) for kind in FORMATS])
    others = F.transform(
        F.filter(pattern_matches(F.col("text"), CANDIDATE), lambda c: ~F.exists(
            F.col("seeds"), lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))),
        lambda s: F.struct(F.lit(None).cast("string").alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return (docs.withColumn("seeds", seeds).select("key", "text", F.explode(F.concat("seeds", others)).alias("s"))
            .select("key", "s.*", _word_before(F.col("text"), F.col("s.start")).alias("pattern")))


def bootstrap(strings: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``value`` and ``kind`` of strings that reliable patterns point to.

    A string's score for a kind is 1 if it is a seed, else 1 minus the product of its patterns' doubts.
    """
    edges = materialize(strings.filter("pattern <> ''").groupBy("pattern", "value").agg(F.max("kind").alias("seed")))
    scores = edges.filter("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    found = None
    for _ in range(rounds):
        patterns = (edges.join(scores, "value").groupBy("pattern", "kind")
                    .agg(F.sum("score").alias("known"), F.count("*").alias("support")).join(sizes, "pattern")
                    .withColumn("trust", F.col("known") / (F.col("n") + 1)).filter((F.col("support") >= MIN_SEEDS) & (F.col("trust") >= RELIABLE / 2)))
        found = materialize(edges.filter("seed IS NULL").join(patterns, "pattern").groupBy("value", "kind")
                            .agg((1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("score")))
        scores = edges.filter("seed IS NOT NULL").select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct().unionByName(found)
    return found.filter(F.col("score") >= RELIABLE).groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of spans, by kind as listed in ``FORMATS``, then start, comma-joined."""
    place = F.array(*[F.lit(kind) for kind in FORMATS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(place, s["kind"]).alias("p"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``found`` (spans of known formats) and ``more`` (spans found by context) for each document."""
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    searched = keyed.withColumn("found", known_formats(F.col("text")))
    results = materialize(searched.select("key", "id", "found"))
    searchable = keyed.filter(F.col("text").rlike("[0-9@]")).withColumn("found", known_formats(F.col("text")))
    strings = materialize(contextual_strings(searchable))
    new = bootstrap(strings)
    more = (strings.filter("kind IS NULL").drop("kind").join(new, "value").groupBy("key")
            .agg(F.collect_set(F.struct("kind", "start", "end", "value")).alias("more")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return results.join(sent_if_small(materialize(more)), "key", "left").withColumn("more", F.coalesce("more", none)).drop("key")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts for each known format, and where all of it stands.

    ``base_sha256`` is the SHA-256 of the known formats' spans; ``spans`` lists these and those found by context.
    """
    found = find_personal_data(read_documents(spark, folder))
    base = F.concat(*[_named(F.col(f"found.{kind}"), kind) for kind in FORMATS])
    return found.select(
        F.col("id").alias("doc_id"), *[F.size(f"found.{kind}").cast("long").alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"), span_list(F.concat(base, "more")).alias("spans"))
