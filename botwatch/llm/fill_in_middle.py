"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two random boundaries into prefix, middle and suffix. The middle moves to the end, behind marks that
say what is what: as prefix, suffix, middle ("psm") or suffix, prefix, middle ("spm"). Other texts stay as they are
("plain"). The cuts follow from the seed and the row's id alone, so reruns agree, whatever the partitions.

Boundaries are the ends of words, each with the white space before it, or of single characters. They form a
``BoundarySet`` for each text, which returns the offsets of both cuts. Only these leave Python; Spark cuts and joins
the texts.

Null counts as an empty text. Empty texts and those that hold a mark stay plain, since they could not be told apart
later. Rows of equal id and text are cut alike; a null id counts as an empty one. All other columns are kept; one that
has the name of the new column is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm.boundary_set import BoundarySet
from botwatch.llm.texts import read_documents, utf8_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = "<[PSM]>"

SEED = 42

#: Of a hundred texts, so many are rearranged; of a hundred of those, so many start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def word_ends(text: bytes) -> np.ndarray:
    """Where the words of a UTF-8 text end, in characters; white space after the last word is a unit of its own."""
    data = np.frombuffer(text, dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    white = _WHITE[data]
    last = ~white
    last[:-1] &= white[1:]
    last[-1] = True
    places = np.flatnonzero(last)
    return places + 1 if text.isascii() else np.cumsum((data & 0xC0) != 0x80)[places]


def character_ends(text: bytes) -> np.ndarray:
    """Where the characters of a UTF-8 text end."""
    return np.arange(1, int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)) + 1)


def _cuts(by_word: bool) -> Callable[..., Column]:
    """The number of units and the character offsets of both cuts, from a text and two random numbers."""
    ends = word_ends if by_word else character_ends

    @F.arrow_udf("struct<n: long, low: long, high: long>")
    def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        found = []
        for one, *draws in zip(utf8_slices(text), first.to_pylist(), second.to_pylist(), strict=True):
            boundaries = BoundarySet(ends(one or b""))
            low, high = sorted(draw % (len(boundaries) + 1) for draw in draws)
            found.append((len(boundaries), *(boundaries.select(units - 1) if units else 0 for units in (low, high))))
        columns = np.array(found, dtype=np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(columns[:, i]) for i in range(3)], names=["n", "low", "high"])

    return cuts


def _draw(digest: Column, nth: int) -> Column:
    """The n-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out_col: str = "fim", seed: int = SEED,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST, by_word: bool = True) -> DataFrame:
    """``docs`` with a struct of ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = docs.withColumn(out_col, _cuts(by_word)(text, _draw(digest, 0), _draw(digest, 1)))
    n, low, high = (F.col(out_col)[name] for name in ("n", "low", "high"))
    plain = (text == "") | text.rlike(MARK) | (_draw(digest, 2) % 100 >= rearranged)
    form = F.when(plain, "plain").when(_draw(digest, 3) % 100 < suffix_first, "spm").otherwise("psm")
    prefix, middle, suffix = F.substring(text, F.lit(1), low), F.substring(text, low + 1, high - low), F.substring(text, high + 1, F.length(text))
    output = (F.when(form == "plain", text)
              .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)))
    return cut.withColumn(out_col, F.struct(
        n.alias("n"), form.alias("form"), F.when(form != "plain", low).alias("prefix_chars"),
        F.when(form != "plain", high - low).alias("middle_chars"), output.alias("output")))


def original_text(output: Column, form: Column) -> Column:
    """The text before ``fill_in_middle``, from its output and form."""
    parts = F.split(output, MARK, -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how it is rearranged, with hashes of the result and of the text restored from it."""
    out = fill_in_middle(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "fim.*")
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
