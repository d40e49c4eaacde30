"""Token totals for every context limit, from one exact histogram of document lengths.

Documents are encoded once and counted by length. Sums over that histogram then
answer any question about a context limit: how many documents fit, how many
tokens a cut at the limit keeps, and at which length a share of documents lies.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tooltally.llm.tables import short_batches

#: How byte-level BPE vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Long runs of white space, on which the pattern gives up.
GAP = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_GAP = re.compile(f"(?<!{GAP}){GAP}{{10000,}}")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


@lru_cache(maxsize=4)
def encoding(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The encoding whose ranks lie at ``path``, a file that every worker has. ``split`` finds the pieces that are merged on their own."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=split, mergeable_ranks=ranks, special_tokens={})


def count_tokens(text: str, path: str, gaps: re.Pattern = LONG_GAP) -> int:
    """Tokens of a text. Long gaps are encoded as the pieces that the pattern would find."""
    encode, at, count = encoding(path).encode_ordinary, 0, 0
    for gap in gaps.finditer(text):
        # The last character of a gap belongs to what follows it.
        end = gap.end() - (gap.end() < len(text))
        count += len(encode(text[at:gap.start()])) + len(encoding(path, "(?s:.+)").encode_ordinary(text[gap.start():end]))
        at = end
    return count + len(encode(text[at:]))


def token_count(text: str | Column, vocabulary: str | None = None) -> Column:
    """Tokens of a text; null has none. ``vocabulary`` is a file of ranks; the default lies in TOKENIZER_DIR."""
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
        for texts in batches:
            yield pa.array([count_tokens(t.as_py(), path) if t.is_valid else 0 for t in texts], pa.int64())

    return count(text)


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per length that occurs, shortest first in every sum.

    ``documents`` of exactly that ``length`` and their ``tokens``; ``longer``
    documents; ``kept_tokens`` when every document is cut after ``length`` tokens;
    ``fitting_tokens`` of the documents that fit whole; and ``quantile``, the share
    of documents up to this length. Null and empty texts have length 0. An empty
    table gives no rows."""
    short_batches(docs.sparkSession)
    counts = docs.select(token_count(docs["text"], vocabulary).alias("length")).groupBy("length").agg(F.count("*").alias("documents"))
    up = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    sums = counts.withColumn("tokens", F.col("length") * F.col("documents")).withColumns({
        "fitting": F.sum("documents").over(up), "fitting_tokens": F.sum("tokens").over(up), "all": F.sum("documents").over(every)})
    longer = F.col("all") - F.col("fitting")
    return sums.select("length", "documents", "tokens", longer.alias("longer"),
                       (F.col("fitting_tokens") + F.col("length") * longer).alias("kept_tokens"), "fitting_tokens",
                       (F.col("fitting") / F.col("all")).alias("quantile"))


def tokens_kept(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``kept_tokens`` and ``longer`` documents for any context limits, also those that no document has as its length."""
    cases = [F.struct(F.lit(limit).cast("long").alias("context"),
                      F.sum(F.least("length", F.lit(limit)) * F.col("documents")).alias("kept_tokens"),
                      F.sum(F.when(F.col("length") > limit, F.col("documents")).otherwise(0)).alias("longer")) for limit in limits]
    return histogram.agg(F.array(*cases).alias("cases")).select(F.inline("cases"))
