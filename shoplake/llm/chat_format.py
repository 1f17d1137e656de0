"""Training texts from conversation event logs.

A log holds what happened while people and a model talked: pieces of messages
as they streamed in, edits, and regenerations. Each conversation's events are
sorted and folded into its final messages, which a template then renders as
one text with the spans to train on.

Control strings written inside a message must not act as such. They get a
backslash after their first character (further backslashes if they have some
already), which reading removes again, so every message comes back unchanged.

All steps are DataFrame operations on the JVM. A conversation is one text in
the end, so its messages have to fit into one row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Strings that this template or other common ones give a meaning.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
TRAINED_ROLE = "assistant"
# Events that discard what the message said before.
RESETS = ["edit", "regenerate"]

_FIRST = "[<\\[]"
_REST = "|".join(re.escape(c[1:]).replace("/", "\\/") for c in CONTROL)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_FIRST})(\\*)({_REST})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_FIRST})\\(\\*)({_REST})", "$1$2$3")


def final_messages(events: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``(conversation, place, message_id, role, text)`` of every message as it ended.

    ``events`` have ``seq``, ``message_id``, ``event``, ``role`` and ``text``. A
    ``delta`` appends its text, an ``edit`` replaces the message by its text, a
    ``regenerate`` empties it. Messages stand in the order of their first
    events, and the first event that has a role gives it. A null text adds
    nothing, a null role is empty, a null ``seq`` comes first; events that tie
    are taken in the order of their other fields.
    """
    step = F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"))
    folded = (events.repartition(conversation).groupBy(conversation, "message_id")
              .agg(F.collect_list(step).alias("steps"), F.min(F.struct("seq")).alias("place"),
                   F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("first")))
    steps = F.array_sort("steps")
    # number of the last event that resets the message, from 1; 0 without one
    last = F.aggregate(F.transform(steps, lambda s, i: F.when(s.event.isin(RESETS), i + 1).otherwise(0)),
                       F.lit(0), lambda a, b: F.greatest(a, b))
    kept = F.slice(steps, F.greatest(last, F.lit(1)), F.size("steps"))
    # a line break would end the role early
    role = F.regexp_replace(F.coalesce("first.role", F.lit("")), r"[\r\n]+", " ")
    return folded.select(conversation, F.col("place.seq").alias("place"), "message_id", role.alias("role"),
                         F.array_join(F.transform(kept, lambda s: s.text), "").alias("text"))


def render(messages: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``(conversation, formatted, loss_spans)``: one text per conversation.

    ``loss_spans`` are the start (from 0) and length, in characters, of what the
    assistant wrote. An empty table gives an empty result.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit("\n"))
    order = [F.col("place"), F.col("message_id")]
    before = Window.partitionBy(conversation).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    pieces = (messages.withColumn("body", escape(F.col("text"))).withColumn("head", head)
              .withColumn("piece", F.concat("head", "body", F.lit(END)))
              .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")))
    turn = F.struct(*order, F.col("piece"), (F.col("role") == TRAINED_ROLE).alias("trained"),
                    F.struct("start", F.length("body").alias("length")).alias("span"))
    turns = pieces.groupBy(conversation).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select(conversation, F.array_join(F.col("turns.piece"), "").alias("formatted"), F.transform(
        F.filter("turns", lambda t: t.trained), lambda t: t.span).alias("loss_spans"))


def read_turns(formatted: str = "formatted") -> Column:
    """The role and text of every turn of a rendered conversation, as they were before."""
    turns = F.slice(F.split(formatted, re.escape(START)), 2, 1 << 30)
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.regexp_replace(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t)),
                                  re.escape(END) + r"\z", "")).alias("text")))


def trained_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """What the loss is taken on, as it was written, in order and with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(F.col(formatted), (s.start + 1).cast("int"), s.length.cast("int")))), "")
