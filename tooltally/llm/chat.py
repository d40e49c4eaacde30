"""Training examples from conversations: one for every assistant turn.

Each example has all turns before the reply as its context, and only the reply is
trained on. A context is the beginning of the conversation's formatted text, so
examples name where it ends instead of repeating it; long conversations stay
linear in size. ``with_context`` spells contexts out where a trainer needs that.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks around a turn's role and text. Inside texts, marks are told apart by a backslash after their first sign.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ASSISTANT = "assistant"


def escaped(text: str | Column) -> Column:
    """Text in which no mark can begin: a backslash more between ``<`` and ``|``."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as it stands in its conversation's formatted text.

    ``seq`` counts the conversation's rows by turn (ties by role and text, nulls
    first); ``formatted`` is the turn with its marks and ``start`` where it begins;
    ``trained_from`` and ``trained_to`` bound the reply for assistant turns, else they
    are null. Null roles and texts are empty; rows without a ``conv_id`` make one conversation."""
    head = F.concat(F.lit(TURN), escaped("role"), F.lit(SAYS))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", "role", F.row_number().over(order).alias("seq"), F.char_length(head).alias("head"),
                        F.concat(head, escaped("text"), F.lit(END)).alias("formatted"))
    size = F.char_length("formatted").cast("long")
    so_far = F.sum(size).over(Window.partitionBy("conv_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reply = F.col("role") == ASSISTANT
    return rows.withColumn("start", so_far - size).select(
        "conv_id", "seq", "formatted", "start", F.when(reply, F.col("start") + F.col("head")).alias("trained_from"),
        F.when(reply, F.col("start") + size - len(END)).alias("trained_to"))


def examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: its context is the conversation's formatted text up to ``trained_from``."""
    return formatted.where(F.col("trained_from").isNotNull()).select(
        "conv_id", "seq", F.col("trained_from").alias("context_chars"), (F.col("trained_to") - F.col("trained_from")).alias("reply_chars"),
        F.col("formatted").alias("reply_turn"))


def with_context(formatted: DataFrame) -> DataFrame:
    """Each example's whole ``text`` with the range to train on. Its size grows with the square of a conversation's length."""
    before = Window.partitionBy("conv_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = formatted.withColumn("formatted", F.array_join(F.collect_list("formatted").over(before), ""))
    return examples(so_far).select("conv_id", "seq", F.col("reply_turn").alias("text"), F.col("context_chars").alias("trained_from"),
                                   (F.col("context_chars") + F.col("reply_chars")).alias("trained_to"))


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
           "n_examples long, example_chars long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of all text under the loss mask, parsed from the formatted text.

    ``formatted`` is a turn, or an example's whole text, which begins at ``start`` 0:
    then the turns that no earlier row held are read from it, and a context that
    differs from the conversation so far is an error. ``turns_sha256`` covers role,
    line feed, text, line feed of each turn. Rows stream through in order, so a
    conversation of any length needs little memory beside its longest example."""
    form = re.compile(re.escape(TURN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.DOTALL)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = zip(*[x.split() for x in DIGESTS.split(", ")])
        schema = pa.schema([(n, pa.int64() if k == "long" else pa.string()) for n, k in zip(names, kinds)])
        done: list[tuple] = []
        now, context = None, ""
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or now[0] != row["conv_id"]:
                    if now:
                        done.append((*now[:2], now[2].hexdigest(), now[3], now[4].hexdigest(), *now[5:]))
                    now, context = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0, 0], ""
                at = now[5] - row["start"]
                if at and not (len(context) == at and row["formatted"].startswith(context)):
                    raise ValueError(f"an example of conversation {row['conv_id']} has another context than its conversation")
                while at < len(row["formatted"]):
                    turn = form.match(row["formatted"], at)
                    role, text = map(unescape, turn.groups())
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                    now[5] += turn.end() - at
                    at = turn.end()
                context = row["formatted"] if row["start"] == 0 else ""
                if row["trained_from"] is not None:
                    lo = row["trained_from"] - row["start"]
                    reply = unescape(row["formatted"][lo:row["trained_to"] - row["start"]])
                    now[3] += len(reply)
                    now[4].update(reply.encode())
                    now[6] += 1
                    now[7] += row["trained_to"]
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done = []
        if now:
            done = [(*now[:2], now[2].hexdigest(), now[3], now[4].hexdigest(), *now[5:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "seq").mapInArrow(digests, DIGESTS)
