"""Quality rules for documents, with a verdict on the hosts they come from.

Each document is measured by simple rules. Failures are counted per host, and
each host's failure rate is drawn towards the rate of all hosts, the more so the
fewer documents it has. Documents of hosts that clearly fail more often than the
mean host must meet a stricter limit, and those of hosts that clearly fail less
often a looser one; a sound document is kept wherever it comes from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tooltally.llm.tables import other_columns, short_batches, stored
from tooltally.llm.textbytes import mixed, row_sums, shingles, spans_of_rows, text_bytes, words

MIN_WORDS = 20
#: Percent of words in repeated windows of eight words.
MAX_REPEATED = 30
#: Percent of symbols against characters in words, and the looser limit for clean hosts.
MAX_SYMBOLS, CLEAN_SYMBOLS = 5, 20
#: Percent of repeated lines, and the stricter limit for poor hosts.
MAX_DUP_LINES, STRICT_DUP_LINES = 60, 20
#: A host is poor when its odds of failing are clearly more than this many times the mean host's, and clean when the mean host's are as clearly more than its own.
ODDS = 2

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
IS_NEWLINE = np.zeros(256, bool)
IS_NEWLINE[10] = True
#: Bytes that go on with a character of several bytes.
CONTINUES = (np.arange(256) & 0xC0) == 0x80


def _measure(texts: pa.Array) -> list[np.ndarray]:
    data, bounds = text_bytes(texts)
    found, n = words(data, bounds), len(texts)
    in_word = np.bincount(found.row, found.end - found.start, n).astype(np.int64)
    lines = words(data, bounds, gap=IS_NEWLINE)
    filled = np.searchsorted(found.start, lines.end) > np.searchsorted(found.start, lines.start)
    row, line = lines.row[filled], lines.hash[filled]
    first = np.unique(mixed(line + mixed(row.astype(np.uint64))), return_index=True)[1]
    n_lines = np.bincount(row, minlength=n)
    window, start = shingles(found, 8)
    window = mixed(window + mixed(found.row[start].astype(np.uint64)))
    order = np.argsort(window)
    twice = window[order][1:] == window[order][:-1]
    repeated = np.zeros(len(found.row) + 8, np.int32)
    repeated[start[order[1:][twice]]] = repeated[start[order[:-1][twice]]] = 1
    before = np.cumsum(repeated)
    before[8:] -= before[:-8].copy()
    return [np.bincount(found.row, minlength=n), in_word - row_sums(CONTINUES[data], bounds), row_sums(IS_SYMBOL[data], bounds),
            n_lines, n_lines - np.bincount(row[first], minlength=n), np.bincount(found.row[before[:len(found.row)] > 0], minlength=n)]


def measures(texts: pa.Array) -> pa.Array:
    """What the rules look at, for whole texts; null texts have no words.

    Words stand between white space. ``word_chars`` counts characters in words,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word that
    equal an earlier line, and ``n_repeat_words`` words in windows of eight words
    that the text holds twice or more."""
    parts = [_measure(texts.slice(lo, hi - lo)) for lo, hi in spans_of_rows(texts)]
    columns = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(len(MEASURES))]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], MEASURES)


def _fails(symbols: int, dup_lines: int) -> Column:
    return (100 * F.col("n_symbols") > symbols * F.col("word_chars")) | (100 * F.col("n_dup_lines") > dup_lines * F.col("n_lines"))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with their measures, ``base_failed`` (too short, or too much of it repeated) and ``failed`` (any rule).

    Columns of the same names are replaced."""
    short_batches(docs.sparkSession)
    columns = other_columns(docs, *MEASURES, "base_failed", "failed")
    measure = F.arrow_udf(measures, ", ".join(f"{name} long" for name in MEASURES))
    return docs.select(*columns, measure(docs["text"]).alias("_m")).select("*", "_m.*").drop("_m").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    ).withColumn("failed", F.col("base_failed") | _fails(MAX_SYMBOLS, MAX_DUP_LINES))


def host_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per ``host``: documents, failures, the failure rate drawn towards that of all hosts, and whether it is ``poor`` or ``clean``.

    The prior is the beta distribution with the mean and spread of the hosts'
    own rates. A verdict must hold two standard deviations off the drawn-in rate,
    so hosts with few documents seldom get one. Documents without a host count as
    one host. ``docs`` come from ``measured``."""
    hosts = stored(docs.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")), "hosts")
    rate = F.col("failures") / F.col("documents")
    seen = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("documents")).alias("noise")).first()
    mean = min(max(seen["mean"] or 0.0, 1e-3), 1 - 1e-3)
    # What the hosts' rates vary beyond chance; little of it makes a strong prior.
    spread = max((seen["spread"] or 0.0) - mean * (1 - mean) * (seen["noise"] or 0.0), 1e-4 * mean * (1 - mean))
    weight = max(mean * (1 - mean) / spread - 1, 1.0)
    drawn = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    margin = 2 * F.sqrt(drawn * (1 - drawn) / (F.col("documents") + weight + 1))
    low, high = drawn - margin, drawn + margin
    return hosts.select("host", "documents", "failures", drawn.alias("failure_rate"), (low * (1 - mean) > ODDS * mean * (1 - low)).alias("poor"),
                        (ODDS * high * (1 - mean) < mean * (1 - high)).alias("clean"))


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` with their measures, ``base_failed``, ``failed``, the host's ``host_failure_rate`` and ``kept``.

    A document is kept if it fails no rule, with the stricter limit on repeated lines
    when its host is poor and the looser one on symbols when its host is clean. Null and empty texts fail; an empty table gives an empty result."""
    rows = measured(docs)
    hosts = host_verdicts(measured(docs.select(F.col(host), docs["text"])), host)
    verdict = hosts.select(F.col("host").alias("_host"), F.col("failure_rate").alias("host_failure_rate"), F.col("poor").alias("_poor"), F.col("clean").alias("_clean"))
    fails = F.when(F.col("_poor"), _fails(MAX_SYMBOLS, STRICT_DUP_LINES)).when(F.col("_clean"), _fails(CLEAN_SYMBOLS, MAX_DUP_LINES)).otherwise(F.col("failed"))
    return rows.drop("host_failure_rate", "kept").join(verdict, F.col(host).eqNullSafe(F.col("_host")), "left").withColumn(
        "kept", ~F.col("base_failed") & ~fails).drop("_host", "_poor", "_clean")
