"""Group the spelling variants of a vocabulary under their most frequent form.

Two words are near if exactly one character is inserted, deleted or replaced. Near
words share their first or their last half, so the vocabulary is cut by halves. In
each part a minimal acceptor of its words is composed with a one-edit transducer and
the acceptor again, starting from the states that the shared half leads to, and the
accepted pairs are read off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tooltally.llm.lexicon import Acceptor, one_edit_apart
from tooltally.llm.tables import stored, whole_groups

#: A form is at least so many times as frequent as its variant.
RATIO = 2


def vocabulary(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words of enough characters that occur often enough. Null words don't count."""
    long = words.where(F.char_length("word") >= least_length)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _rows(words: list[str], group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A line for each word, with its group before its characters, in order; and where each word stood."""
    letters = np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length) if length else np.zeros((len(words), 0), np.uint32)
    rows = np.concatenate([group[:, None].astype(np.uint32), letters], axis=1)
    order = np.lexsort(rows.T[::-1])
    return rows[order], order


def _near(table: pa.Table) -> pa.RecordBatch:
    """Near words of a table of whole parts."""
    place, keys = table["part"].combine_chunks().dictionary_encode(), {}
    part, names = place.indices.to_numpy(), place.dictionary.to_pylist()
    word, n = table["word"].to_pylist(), table["n"].to_numpy()
    crowded = np.bincount(part, minlength=len(names)) > 1
    for i in np.flatnonzero(crowded[part]):
        side, length = names[part[i]].split(":", 2)[:2]
        keys.setdefault((side, int(length)), []).append(i)
    left, right, half = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for (side, length), rows in keys.items():
        front = length // 2
        shared = front if side == "front" else length - front
        acceptors = []
        for extra in (0, 1):
            own = np.array([i for i in rows if len(word[i]) == length + extra], np.int64)
            rest = [word[i][shared:] if side == "front" else word[i][:length + extra - shared][::-1] for i in own]
            lines, order = _rows(rest, part[own], length + extra - shared)
            acceptors.append((Acceptor(lines), own[order]))
        (a, own), (b, longer) = acceptors
        for other, numbers in ((a, own), (b, longer)):
            if len(own) and len(numbers):
                u, v = one_edit_apart(a, other, length - shared + 1)
                left.append(own[u])
                right.append(numbers[v])
                half.append(np.full(len(u), -1 if side == "front" else front))
    a, b = np.concatenate(left), np.concatenate(right)
    text = pa.array(word, pa.string())
    return pa.RecordBatch.from_pydict({"word": text.take(pa.array(a)), "n": pa.array(n[a]), "near": text.take(pa.array(b)),
                                       "near_n": pa.array(n[b]), "half": pa.array(np.concatenate(half))})


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words once, with their counts: ``word``, ``n``, ``near``, ``near_n``.

    ``words`` has distinct words (``word``, ``n``). A part holds words of one length,
    or one more, that share half their letters, and is the most that one task must
    hold together."""
    length = F.char_length("word")
    parts = []
    for base in (length, length - 1):
        front = F.floor(base / 2).cast("int")
        parts += [F.concat(F.lit("front:"), base, F.lit(":"), F.left("word", front)),
                  F.concat(F.lit("back:"), base, F.lit(":"), F.right("word", base - front))]

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            yield _near(table)

    parted = words.where(length > 0).select("word", "n", F.explode(F.array(*parts)).alias("part"))
    pairs = parted.repartition("part").sortWithinPartitions("part").mapInArrow(composed, "word string, n long, near string, near_n long, half long")
    # Pairs that share both halves are found in front.
    return pairs.where((F.col("half") < 0) | (F.left("word", F.col("half").cast("int")) != F.left("near", F.col("half").cast("int")))).drop("half")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends, for words that have a form.

    Each round doubles the steps taken. Counts at least double from word to form, so there are few."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        links = stored(further, "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def variants(words: DataFrame) -> DataFrame:
    """For every word of a vocabulary (``word``, ``n``): its ``form``, ``root``, ``n_near`` and ``form_n``.

    The form is the most frequent near word, if it is at least RATIO times as
    frequent (of equals, the first in code-point order); else null. ``root`` is the
    form that no other form follows, or the word itself. Repeated rows of a word count
    together; null and empty words are left out; an empty vocabulary gives no rows."""
    words = stored(words.where("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "vocabulary")
    pairs = near_words(words)
    both = pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                    F.when(-F.col("best.n") >= RATIO * F.col("n"), F.struct("best.near", (-F.col("best.n")).alias("n"))).alias("best"))
    found = stored(found.select("word", "n", "n_near", F.col("best.near").alias("form"), F.col("best.n").alias("form_n")), "near-words")
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
