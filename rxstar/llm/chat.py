"""Chat transcripts rebuilt from event logs and rendered as training text.

A chat service logs what happens, not what a conversation finally says: streamed pieces of an
answer, edits, regenerated answers. Events are partitioned by message and sorted by sequence
number; the last event that starts a text afresh and all pieces after it are the final text.
Messages are then put in order and rendered with a template that marks turns.

Template of a turn: `### role`, a line break, the text, `</turn>`, a line break. Inside texts
a backslash breaks up `##` and `</`, so no text can pose as a mark; a backslash itself is
doubled, so the text can be read back exactly. Roles are URL-encoded, which leaves plain names as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>\n"
LEARNED_ROLE = "assistant"
# Events that discard what a message said before: its first text, a user's edit, a new answer.
FRESH = ("start", "edit", "regenerate")


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.regexp_replace(doubled, "#(?=#)", r"#\\"), F.lit("</"), F.lit("<\\/"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) from events (conv_id, message, seq, kind, role, text).

    Kinds: `start`, `edit` and `regenerate` begin the text afresh with their own text, `delta` adds
    to it, `delete` removes the message unless it is begun again later. Events delivered twice
    count once. A null text adds nothing, an unknown kind is taken as `delta`, and a message's
    role is that of its last event that has one.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    resets = F.transform("log", lambda e: F.coalesce(e["kind"].isin(*FRESH, "delete"), F.lit(False)))
    last = F.size("log") - F.coalesce(F.nullif(F.array_position(F.reverse(resets), True), F.lit(0)), F.size("log")) + 1
    final = logs.withColumn("final", F.slice("log", last, F.size("log"))).filter(
        F.coalesce(F.col("final")[0]["kind"] != "delete", F.lit(True))
    )
    roles = F.filter(F.col("log")["role"], lambda role: role.isNotNull())
    return final.select(
        "conv_id", "message", F.try_element_at(roles, F.lit(-1)).alias("role"), F.array_join(F.col("final")["text"], "").alias("text")
    )


def render_chats(messages: DataFrame) -> DataFrame:
    """One row per conversation: `formatted`, and `loss_spans`, where its learned text lies.

    Messages are ordered by `message`. Spans are [start, end) in characters of `formatted` and
    cover the assistant's texts without their marks; an empty text has an empty span. A null role
    is rendered as an empty one. A rendered conversation must fit in one row.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    turns = messages.select(
        "conv_id", "message", (F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False))).alias("learned"),
        F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"),
    )
    upto = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.length("head") + F.length("body") + len(CLOSE)).over(upto) - len(CLOSE)
    turn = F.struct(
        "message", F.concat("head", "body", F.lit(CLOSE)).alias("written"), "learned",
        F.struct((F.col("end") - F.length("body")).alias("start"), "end").alias("span"),
    )
    chats = turns.withColumn("end", end).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return chats.select(
        "conv_id",
        F.array_join(F.col("turns.written"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text)."""
    turns = F.filter(F.split(formatted, CLOSE), lambda turn: turn != "")
    head = lambda turn: F.substring_index(turn, "\n", 1)
    return F.transform(turns, lambda turn: F.struct(
        F.url_decode(F.substring(head(turn), F.lit(len(OPEN) + 1), F.length(turn))).alias("role"),
        unescape(F.substring(turn, F.length(head(turn)) + 2, F.length(turn))).alias("text"),
    ))


def learned_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, span after span, with escapes undone."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")


def chat_report(events: DataFrame) -> DataFrame:
    """Lengths and digests of what the rendered conversations say, read back from the rendered text."""
    chats = render_chats(fold_events(events)).withColumn("said", parse_turns(F.col("formatted")))
    chats = chats.withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
    everything = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("said").cast("bigint").alias("n_turns"),
        F.sha2(everything, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
