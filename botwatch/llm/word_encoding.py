"""Encode texts into token ids and back with a BPE vocabulary whose tokens never cross white space.

Words repeat far more than texts, so the work goes into distinct words:

1. Spark splits all texts at white space and counts each distinct word.
2. The words that recur most are encoded once and sent to every task as a table; its size is bounded,
   whatever the corpus holds (``TABLE_WORDS``).
3. In each batch of texts, the distinct words are joined to that table. Those it lacks are rare, and each is
   encoded once for the batch. The ids then take the places of the words in the texts.

Decoding joins ids to their pieces; the vocabulary bounds that table.

A null or empty text, and one of white space alone, has no ids, and no ids decode to an empty text. Each row is
encoded for itself, so repeated rows stay. All other columns are kept; one that has the name of the new column is
replaced.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from botwatch.llm.texts import SPACES, read_documents, small_batches
from botwatch.session import materialize

VOCABULARY = "word_bpe_49k.json"

#: Bytes of text or ids in a row slice, and distinct words encoded at once, to bound a task's memory; a single longer text is a
#: slice of its own.
SLICE_SIZE, SLICE_WORDS = 3_000_000, 4_096

#: Stands between words that are encoded together.
SEPARATOR = "\0"

#: Most words in the table that every task holds; with their ids they take about 40 MB.
TABLE_WORDS = 2**18


def read_tokenizer(path: str) -> Tokenizer:
    """A tokenizer file, without truncation and padding; raises if its tokens cross white space or it has a decoder."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if ids(" a \n b ") != ids("a") + ids("b") or tokenizer.decoder is not None:
        raise ValueError(f"{path}: its tokens must lie within words, and pieces must be joined by spaces")
    return tokenizer


def _word_encoder(saved: str, table: dict[str, bytes]) -> Callable[[list[str]], list[bytes]]:
    """A function from distinct words to their ids, each word's as the bytes of 32-bit numbers.

    Words that the table lacks are encoded as one text, since each call costs more than a word.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    tokenizer = Tokenizer.from_str(saved)

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32)

    mark, = ids_of(SEPARATOR)

    def encode(words: list[str]) -> list[bytes]:
        found = [table.get(word) for word in words]
        rare = [i for i, ids in enumerate(found) if ids is None]
        for i in [i for i in rare if SEPARATOR in words[i]]:
            found[i] = ids_of(words[i]).tobytes()
        rare = [i for i in rare if found[i] is None]
        for first in range(0, len(rare), SLICE_WORDS):
            some = rare[first:first + SLICE_WORDS]
            ids = ids_of(f" {SEPARATOR} ".join([words[i] for i in some]))
            ends = [*np.flatnonzero(ids == mark).tolist(), len(ids)]
            begin = 0
            for i, end in zip(some, ends, strict=True):
                found[i] = ids[begin:end].tobytes()
                begin = end + 1
        return found

    return encode


def _by_slices(rows: pa.Array, sizes: pa.Array, change: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``change`` of consecutive rows whose sizes add up to about ``SLICE_SIZE``."""
    ends = np.cumsum(sizes.to_numpy(), dtype=np.int64)
    found, row = [], 0
    while row < len(rows):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_SIZE, side="right")))
        found.append(change(rows.slice(row, stop - row)))
        row = stop
    return pa.concat_arrays(found)


def _ids_by_row(texts: pa.Array, encode: Callable[[list[str]], list[bytes]]) -> pa.Array:
    """The ids of each text: its words are joined to those of the distinct words, by position."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    each = encode(words.dictionary.to_pylist())
    ends = np.cumsum([0, *(len(ids) // 4 for ids in each)], dtype=np.int32)
    of_word = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(each), dtype=np.int32)))
    before = np.append(0, np.cumsum(np.diff(ends)[words.indices.to_numpy()], dtype=np.int64))
    rows = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64))
    return pa.ListArray.from_arrays(pa.array(before[rows].astype(np.int32)), of_word.take(words.indices).flatten())


def _with_ids(texts: DataFrame, tokenizer: Tokenizer, table: dict[str, bytes], text_col: str, out_col: str) -> DataFrame:
    sent = texts.sparkSession.sparkContext.broadcast((tokenizer.to_str(), table))
    encoders: list[Callable] = []  # one for each Python worker

    @F.arrow_udf("array<int>")
    def ids_of(text: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(_word_encoder(*sent.value))
        text = text.fill_null("")
        return _by_slices(text, pc.binary_length(text), lambda some: _ids_by_row(some, encoders[0]))

    return texts.withColumn(out_col, ids_of(text_col))


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = TABLE_WORDS) -> DataFrame:
    """At most ``most`` distinct words (``word``, ``n``) that occur more than once, the most frequent ones.

    Words are taken down to the same number of occurrences, which a small histogram decides.
    """
    words = docs.select(F.explode(F.split(text_col, SPACES)).alias("word")).filter("word <> ''")
    counts = materialize(words.groupBy("word").agg(F.count("*").alias("n")).filter("n > 1"))
    level = F.floor(F.log2("n") * 8)
    room, lowest = most, None
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        room -= row.words
        if room < 0:
            break
        lowest = row.level
    return counts.filter(level >= lowest) if lowest is not None else counts.limit(0)


def encode_texts(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", out_col: str = "ids",
                 table_words: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with the token ids of each text, as the tokenizer gives them for the whole text without special tokens added."""
    small_batches(docs.sparkSession)
    frequent = _with_ids(frequent_words(docs, text_col, table_words), tokenizer, {}, "word", "ids").select("word", "ids").toArrow()
    table = {word: array("i", ids).tobytes() for word, ids in zip(*(frequent.column(c).to_pylist() for c in ("word", "ids")), strict=True)}
    return _with_ids(docs, tokenizer, table, text_col, out_col)


def _joined_pieces(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """The pieces of each row's ids in one text; the last piece, null, stands for all ids outside the vocabulary."""
    flat = ids.flatten().to_numpy()
    known = np.where((flat >= 0) & (flat < len(pieces)), flat, np.int32(len(pieces) - 1))
    ends = np.append(np.int32(0), np.cumsum(pc.list_value_length(ids).to_numpy(), dtype=np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pieces.take(pa.array(known))), " ")


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the pieces of each row's ids, joined by spaces; null if an id lies outside the vocabulary."""
    pieces = [tokenizer.id_to_token(i) for i in range(max(tokenizer.get_vocab().values(), default=-1) + 1)]
    sent = encoded.sparkSession.sparkContext.broadcast(pieces)
    tables: list[pa.Array] = []  # one for each Python worker

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        if not tables:
            tables.append(pa.array([*sent.value, None], pa.string()))
        return _by_slices(ids, pc.list_value_length(ids), lambda some: _joined_pieces(some, tables[0]))

    # coalesce() keeps Spark from chaining this function to the one behind the ids, which would then run twice
    return encoded.withColumn(out_col, text_of(F.coalesce(ids_col, F.array().cast("array<int>"))))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For each document, the number of its tokens, and hashes of its ids and of the text that they decode to.

    The vocabulary lies in ``tokenizer_dir`` (default: TOKENIZER_DIR).
    """
    tokenizer = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = encode_texts(read_documents(spark, folder).select("doc_id", "text"), tokenizer).select("doc_id", "ids")
    return decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
