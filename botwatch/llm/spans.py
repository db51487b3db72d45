"""Where a pattern matches in a text, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Offsets are summed up in chunks, so that a text with very many matches takes no quadratic time.
CHUNK = 256

SPAN = "array<struct<start:int,end:int,value:string>>"


def pattern_matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (in characters, end exclusive) and ``value`` of the matches, leftmost first.

    No match may be empty. The offsets follow from the lengths of the matches and of the pieces between them.
    """
    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), lambda piece: F.length(piece))
        parts = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return F.transform(F.array(parts), _offsets)[0]

    return F.transform(
        F.array(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))),
        lambda found: F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(placed(found)))[0]


def _offsets(parts: Column) -> Column:
    def one(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    def chunk(seen: Column, c: Column) -> Column:
        inner = F.aggregate(F.slice(parts, c * CHUNK + 1, CHUNK), F.struct(seen["at"].alias("at"), F.array().cast(SPAN).alias("spans")), one)
        return F.transform(F.array(inner), lambda i: F.struct(
            i["at"].alias("at"), F.concat(seen["chunks"], F.array(i["spans"])).alias("chunks")))[0]

    chunks = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / CHUNK).cast("int"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("chunks"))
    return F.aggregate(chunks, start, chunk, lambda seen: F.flatten(seen["chunks"]))


def replace_spans(text: Column, spans: Column, mark: str = "") -> Column:
    """The text with ``mark`` in place of each of the ordered, separate spans."""
    def one(seen: Column, s: Column) -> Column:
        before = F.substr(text, (seen["at"] + 1).cast("int"), (s["start"] - seen["at"]).cast("int"))
        return F.struct(F.concat(seen["parts"], F.array(before)).alias("parts"), s["end"].cast("long").alias("at"))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(spans, start, one, lambda seen: F.array_join(
        F.concat(seen["parts"], F.array(F.substr(text, (seen["at"] + 1).cast("int")))), mark))
