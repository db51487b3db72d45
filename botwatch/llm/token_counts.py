"""Token totals for every context limit from one exact histogram of encoded lengths.

Each document is encoded whole, in the executors, and only its length is kept.
The histogram has a row for each distinct length; sums from its long end answer
how many documents exceed a limit, how many tokens remain when each document is
cut at the limit, and which length a given share of documents reaches.

Null and empty texts have length 0. Repeated documents count each time.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.llm.texts import read_documents, small_batches

RANKS = "byte_bpe_50k.tiktoken"

#: How the vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_lengths(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, text_col: str = "text",
                  out_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text. The vocabulary is read here and sent to the executors."""
    small_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    built: list[tiktoken.Encoding] = []  # one for each Python worker

    @F.arrow_udf("long")
    def length(text: pa.Array) -> pa.Array:
        if not built:
            built.append(tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=sent.value, special_tokens={}))
        return pa.array([len(built[0].encode_ordinary(t)) if t else 0 for t in text.to_pylist()], type=pa.int64())

    return docs.withColumn(out_col, length(text_col))


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row for each distinct length, with what holds if it were the context limit.

    ``n_docs`` documents have this length, ``docs_over`` are longer, ``tokens_kept`` remain when longer ones
    are cut to it, ``tokens_within`` belong to documents that fit whole, and ``share_within`` of the documents fit.
    """
    counts = lengths.groupBy(F.col(length_col).alias("n_tokens")).agg(F.count("*").alias("n_docs"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (counts
            .withColumn("docs_over", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
            .withColumn("tokens_within", F.sum(tokens).over(everything) - F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
            .withColumn("tokens_kept", F.col("tokens_within") + F.col("n_tokens") * F.col("docs_over"))
            .withColumn("share_within", 1 - F.col("docs_over") / F.sum("n_docs").over(everything)))


def length_at_share(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents do not exceed; None without documents."""
    return histogram.filter(F.col("share_within") >= share).agg(F.min("n_tokens")).first()[0]


def context_limits(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The length histogram of all documents; the vocabulary lies in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    return length_histogram(token_lengths(read_documents(spark, folder).select("text"), ranks))
