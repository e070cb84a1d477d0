"""Chat formatting: conversations rebuilt from their event log and rendered with a loss mask.

A log row is one event of a conversation, in the order of ``seq``:

- ``message`` opens a message with a role and a first piece of text,
- ``delta`` appends streamed text to the message opened last,
- ``regenerate`` clears the message opened last and starts its text again,
- ``edit`` replaces the text of message number ``target`` (counted from 1).

Folding is done with windows over the log: a running count numbers the
messages, the last event that starts a message's text over hides what came
before it, and the pieces left are joined in order.

The rendered form marks turns with control strings. The same strings inside a
text are escaped by a backslash after ``<``, which also escapes earlier
escapes, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papertrail.tables import load_table

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, message, role, text)`` of an event log.

    ``events`` has ``conv_id, seq, kind, target, role, text``. Null texts are
    empty, null roles stay null. Deltas and regenerations before any message,
    edits of messages that do not exist and unknown kinds change nothing. Ties
    in ``seq`` are ordered by kind, role and text, so reruns agree.
    """
    order = ["seq", F.col("kind").desc(), "role", "text"]
    by_time = Window.partitionBy("conv_id").orderBy(*order)
    numbered = (
        events.filter(F.col("kind").isin("message", "delta", "regenerate", "edit"))
        .select("conv_id", "kind", "target", "role", F.coalesce("text", F.lit("")).alias("text"), "seq")
        .withColumn("at", F.row_number().over(by_time))
        .withColumn("opened", F.sum(F.when(F.col("kind") == "message", 1).otherwise(0)).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("message", F.when(F.col("kind") == "edit", F.col("target")).otherwise(F.col("opened")).cast("long"))
        .filter((F.col("message") >= 1) & (F.col("message") <= F.col("opened")))
    )
    own = Window.partitionBy("conv_id", "message")
    restart = F.max(F.when(F.col("kind") != "delta", F.col("at"))).over(own)
    role = F.max(F.when(F.col("kind") == "message", F.col("role"))).over(own)
    pieces = numbered.select("conv_id", "message", "at", "text", restart.alias("restart"), role.alias("role"))
    whole = F.sort_array(F.collect_list(F.struct("at", "text")))
    return (
        pieces.filter("at >= restart")
        .groupBy("conv_id", "message")
        .agg(F.first("role").alias("role"), F.array_join(F.transform(whole, lambda x: x["text"]), "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, segments)``: each conversation in the chat template, with its loss mask.

    ``segments`` is an array of ``(text, loss)`` whose texts joined are the
    rendered conversation; ``loss`` marks the assistant's own words, which are
    all that a model is trained on.
    """
    head = F.concat(F.lit(START), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    spoken = F.coalesce(F.col("role") == "assistant", F.lit(False))
    turn = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), spoken.alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )
    turns = F.sort_array(F.collect_list(F.struct("message", turn.alias("turn"))))
    return messages.groupBy("conv_id").agg(F.flatten(F.transform(turns, lambda x: x["turn"])).alias("segments"))


def rendered_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(text: Column) -> Column:
    """The turns of a rendered conversation as an array of ``(role, text)``, unescaped."""
    parts = F.filter(F.split(text, r"<\|im_start\|>", -1), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.replace(F.substring_index(part, "\n", 1), F.lit(BREAK), F.lit("\n"))
        said = F.regexp_extract(part, r"(?s)\A[^\n]*\n(.*)<\|im_end\|>\n\z", 1)
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    return F.transform(parts, turn)


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered conversations ``(conv_id, segments)`` of an event log; see the module's text."""
    return render(fold_events(events))


def chat_digests(events: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, read back from its rendered form and loss mask.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, formatted``. Equal digests before and after a change of
    template show that no turn was lost, reordered or altered.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        format_conversations(events)
        .select("conv_id", rendered_text(F.col("segments")).alias("formatted"), F.array_join(trained, "").alias("trained"))
        .withColumn("turns", read_back(F.col("formatted")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "formatted",
        )
    )
