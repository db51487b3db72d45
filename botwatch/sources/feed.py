"""The raw recent-changes feed: event-stream lines to typed edits.

Captured lines are ``event: ...``, ``id: ...``, blank lines, ``:ok``
heartbeats and payload lines ``data: {json}``. Payloads are parsed as strict,
standard JSON with Spark's VARIANT parser (no single quotes, unquoted keys,
NaN or duplicate keys). To reject trailing text after the object, the payload
is parsed inside a one-element array: ``[payload]`` must hold exactly one
value. Field types are then checked on the variant, so a quoted number or the
string "true" never passes for a number or a boolean. Every expression is a
built-in, so the same code runs on batch tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD_PREFIX = "data: "
EDIT_FIELDS = ["title", "username", "is_bot", "epoch_s", "comment", "length_old", "length_new"]
# Rejection reasons, in the order they are checked.
REASONS = ("malformed_json", "not_object", "missing_title", "bad_bot", "bad_timestamp")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def payload_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines starting exactly with ``data: `` with ``payload`` = the rest of the line, unchanged."""
    return (lines.filter(F.col(value_col).startswith(PAYLOAD_PREFIX))
            .withColumn("payload", F.substr(F.col(value_col), F.lit(len(PAYLOAD_PREFIX) + 1))))


def keep_fraction(fraction: float, seed: int, *cols: str) -> Column:
    """Repeatable Bernoulli choice: a seeded 64-bit hash of ``cols`` below ``fraction``.

    The decision depends only on the row's values and the seed, so reruns,
    partitioning, batch boundaries and retries keep the same rows.
    """
    scale = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols]), F.lit(scale))
    return h < F.lit(fraction * scale)


def sample_lines(lines: DataFrame, fraction: float = 0.2, seed: int = 42,
                 cols: tuple = ("line_id", "value")) -> DataFrame:
    """A repeatable ``fraction`` sample of feed lines, taken before any parsing or state."""
    return lines.filter(keep_fraction(fraction, seed, *cols))


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _edit_struct(v: Column) -> Column:
    """Reason and edit fields of one parsed payload value ``v`` (null when the JSON was rejected)."""
    obj = F.schema_of_variant(v).startswith("OBJECT")
    title_t = _type_of(v, "$.title")
    bot_t = _type_of(v, "$.bot")
    ts_t = _type_of(v, "$.timestamp")
    numeric = ts_t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | ts_t.startswith("DECIMAL")
    reason = (F.when(v.isNull(), F.lit(REASONS[0]))
              .when(~obj, F.lit(REASONS[1]))
              .when(F.variant_get(v, "$.title", "variant").isNull() | ~title_t.isin("STRING", "VOID"),
                    F.lit(REASONS[2]))
              .when(F.coalesce(bot_t != "BOOLEAN", F.lit(True)), F.lit(REASONS[3]))
              .when(F.coalesce(~numeric, F.lit(True)), F.lit(REASONS[4])))

    def text_or_empty(path: str) -> Column:
        return (F.when(F.variant_get(v, path, "variant").isNull(), F.lit(""))
                .otherwise(F.try_variant_get(v, path, "string")))

    def integer(path: str) -> Column:
        return F.when(_type_of(v, path).isin(*INTEGER_TYPES), F.try_variant_get(v, path, "bigint"))

    return F.struct(reason.alias("reason"),
                    F.try_variant_get(v, "$.title", "string").alias("title"),
                    text_or_empty("$.user").alias("username"),
                    F.try_variant_get(v, "$.bot", "boolean").alias("is_bot"),
                    F.try_variant_get(v, "$.timestamp", "double").alias("epoch_s"),
                    text_or_empty("$.comment").alias("comment"),
                    integer("$.length.old").alias("length_old"),
                    integer("$.length.new").alias("length_new"))


def parse_payloads(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the edit fields and ``reason`` (null for a valid edit) to each payload line.

    The payload is parsed once per row: the parsed value is bound to a lambda
    variable and the fields come out of an ``inline`` generator, so the
    optimizer cannot copy the parse into each predicate or field that uses it.

    The parser ignores text after a complete value. So the payload is parsed as the
    first of two array elements, and counts only if the second, its own hash, follows.
    """
    mark = F.xxhash64(payload_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(payload_col), F.lit(","), mark.cast("string"), F.lit("]")))

    def first_value(w: Column) -> Column:
        one = (w.isNotNull() & F.try_variant_get(w, "$[0]", "variant").isNotNull()
               & (F.try_variant_get(w, "$[1]", "bigint") == mark)
               & F.try_variant_get(w, "$[2]", "variant").isNull())
        return F.when(one, F.try_variant_get(w, "$[0]", "variant"))

    parsed = F.transform(F.array(wrapped),
                         lambda w: F.transform(F.array(first_value(w)), _edit_struct)[0])
    return payloads.select("*", F.inline(parsed))


def parse_edits(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Valid edits of the payload lines (other columns of the input are kept)."""
    return parse_payloads(payloads, payload_col).filter(F.col("reason").isNull()).drop("reason")


def quarantine(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Payload lines that ``parse_edits`` rejects, with the first reason that applies."""
    p = parse_payloads(payloads, payload_col)
    return p.filter(F.col("reason").isNotNull()).drop(*EDIT_FIELDS)
