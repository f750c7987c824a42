"""Chat formatting from event logs.

A conversation is logged as events.  They are folded, in order, into final
messages, and these are rendered with a chat template:

* ``message`` (or no kind) opens a message with its text,
* ``delta`` adds streamed text to the message,
* ``edit`` replaces the message's text,
* ``regenerate`` drops the message's text, for new deltas to follow.

An event belongs to the latest message before it, or to the message whose
sequence number it names as its target.

The template marks turns with control strings.  Those, and the ones other chat
templates use, are broken up inside texts by a backslash, and backslashes are
doubled, so no text can end a turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
#: First character of a control string of this or another common template, with the rest behind it.
CONTROL = r"(<(?=\|[a-z0-9_]+\|>|/?s>|(?:start|end)_of_turn>|</?SYS>>|/SYS>>)|\[(?=/?INST\]))"


def escaped(text: Column) -> Column:
    """The text without control strings; ``unescaped`` undoes it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, seq, role, text, kind, target) into (conv_id, place, role, text).

    Events with the same ``seq`` go by target, role and text; null ``seq`` comes
    last.  Null texts are empty.  Events before the first message, or with a
    target that is no message, form a message of their own; its role is that of
    its first event.
    """
    log = Window.partitionBy("conv_id").orderBy(F.col("seq").isNull(), "seq", "target", "role", "text")
    opens = F.coalesce(F.col("kind"), F.lit("message")) == "message"
    message = Window.partitionBy("conv_id", "message", "copy")
    first_named = (Window.partitionBy("conv_id", "message").orderBy("place")
                   .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = (events.select("conv_id", "seq", "target", "role", "kind",
                            F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("place", F.row_number().over(log))
              .withColumn("latest", F.last(F.when(opens, F.struct("seq", "place")), ignorenulls=True)
                          .over(log.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("message", F.coalesce("target", F.col("latest.seq")))
              # messages that share a seq stay apart
              .withColumn("copy", F.when(F.col("target").isNull(), F.col("latest.place"))))
    opened = F.first(F.when(opens, F.col("place")), ignorenulls=True).over(first_named)
    placed = placed.withColumn("copy", F.coalesce("copy", opened, F.lit(0)))
    restarts = F.when(opens | F.col("kind").isin("edit", "regenerate"), F.col("place"))
    return (placed.withColumn("from", F.coalesce(F.max(restarts).over(message), F.lit(0)))
            .groupBy("conv_id", "message", "copy")
            .agg(F.min("place").alias("place"), F.min_by("role", "place").alias("role"),
                 F.sort_array(F.collect_list(F.when(F.col("place") >= F.col("from"), F.struct("place", "text"))))
                 .alias("parts"))
            .select("conv_id", "place", "role",
                    F.array_join(F.transform("parts", lambda part: part["text"]), "").alias("text")))


def format_conversations(events: DataFrame, *, conv_id: str = "conv_id", seq: str = "turn", role: str = "role",
                         text: str = "text", kind: str | None = None, target: str | None = None) -> DataFrame:
    """One training example per conversation: conv_id and ``segments`` (text, loss).

    The segments joined are the formatted text; those with ``loss`` hold the
    assistant's words, the only ones a model should learn to write.  An example
    is one row, so a conversation has to fit in a row.  A null role is empty;
    line breaks in roles follow a backslash; events with a null conv_id are one
    conversation; repeated rows are repeated events; no events, no rows.
    """
    named = events.select(
        F.col(conv_id).alias("conv_id"), F.col(seq).alias("seq"), F.col(role).alias("role"),
        F.col(text).alias("text"), (F.col(kind) if kind else F.lit(None).cast("string")).alias("kind"),
        (F.col(target) if target else F.lit(None)).cast(events.schema[seq].dataType).alias("target"))
    name = F.coalesce("role", F.lit(""))
    written = F.replace(escaped(name), F.lit("\n"), F.lit("\\\n"))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    turn = F.array(segment(F.concat(F.lit(TURN_START), written, F.lit("\n")), F.lit(False)),
                   segment(escaped(F.col("text")), name == "assistant"),
                   segment(F.lit(TURN_END), F.lit(False)))
    return (final_messages(named).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("place", turn.alias("turn")))).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say when read back, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` the assistant texts in order, with nothing between.
    """
    joined = lambda parts: F.array_join(parts, "")
    turns = F.filter(F.split("formatted", r"<\|im_end\|>\n", -1), lambda turn: turn != "")
    bodies = F.transform(turns, lambda turn: F.concat(
        unescaped(F.substr(turn, F.lit(len(TURN_START) + 1))), F.lit("\n")))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    return (formatted.select("conv_id", joined(F.transform("segments", lambda s: s["text"])).alias("formatted"),
                             joined(loss).alias("loss"))
            .select("conv_id", F.size(turns).cast("long").alias("n_turns"),
                    F.sha2(joined(bodies), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
