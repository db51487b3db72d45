"""Per-edit expressions: size, readable time, comment keywords and signatures.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and apply to batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bot-related keywords searched for in edit comments, in output order.
KEYWORDS = ("revert", "undo", "fix", "auto", "bot", "updated", "added")
GENERIC = "generic_edit"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edit_size(length_new: Column | str = "length_new", length_old: Column | str = "length_old") -> Column:
    """Signed page-length change; null unless both lengths are known."""
    return _col(length_new) - _col(length_old)


def formatted_time(epoch_s: Column | str = "epoch_s") -> Column:
    """Epoch seconds as UTC ``yyyy-MM-dd HH:mm:ss``, fraction dropped toward the past.

    The seconds are added to a zone-less epoch and cast to text, so neither the
    session time zone nor daylight-saving gaps can move the result.
    """
    secs = F.floor(_col(epoch_s)).cast("bigint")
    ts = F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return ts.cast("string")


def keyword_flag(comment: Column | str, keyword: str) -> Column:
    """True when ``keyword`` occurs as a substring of the lower-cased comment."""
    return F.coalesce(F.lower(_col(comment)).contains(keyword), F.lit(False))


def comment_keywords(comment: Column | str = "comment") -> Column:
    """Space-joined keywords found in the comment (each once, list order), else ``generic_edit``."""
    low = F.lower(_col(comment))
    hits = F.concat_ws(" ", *[F.when(low.contains(k), F.lit(k)) for k in KEYWORDS])
    return F.coalesce(F.nullif(hits, F.lit("")), F.lit(GENERIC))


def interval_text(interval: Column | str) -> Column:
    """Interval seconds with one fractional digit (``5.0``, ``-3.0``, ``10000000.0``), '' when null."""
    return F.coalesce(_col(interval).cast("decimal(38,1)").cast("string"), F.lit(""))


def signature(interval: Column | str, keywords: Column | str, title: Column | str,
              size: Column | str) -> Column:
    """User-free edit signature: SHA-256 hex of ``interval|keywords|title|size``.

    Missing parts are empty strings, so the text always has four fields.
    """
    text = F.concat_ws(
        "|",
        interval_text(interval),
        F.coalesce(_col(keywords), F.lit("")),
        F.coalesce(_col(title), F.lit("")),
        F.coalesce(_col(size).cast("bigint").cast("string"), F.lit("")),
    )
    return F.sha2(text, 256)
