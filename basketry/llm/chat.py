"""Rebuilding conversations from their event logs and rendering them for training.

A chat service logs events, not messages: a message starts, text arrives in
pieces, somebody edits a message, an answer is generated again.  The log of
each conversation is replayed in sequence order, folded into the final
message of every turn, and rendered with a template that marks the turns.

Texts may hold the template's own control strings, or those of other common
templates.  In the rendered text a backslash follows every ``<``, ``[`` and
backslash of a text or role, which breaks all such strings and can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Event kinds: ``message`` opens a turn with its first text, ``delta`` appends,
# ``edit`` replaces the text, ``regenerate`` discards it and starts anew.
OPENING, APPENDING, REPLACING = "message", "delta", ("edit", "regenerate")

TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Break every control string of a text reversibly."""
    return F.regexp_replace(text, r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of every conversation, replayed from its event log.

    ``events`` has ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and
    ``text``.  Events apply to their turn in ``seq`` order (ties by role, then
    text).  A ``message`` event always opens a message of its own, so a turn
    logged twice stays two messages; events before a turn's first message
    belong to that message.  A null text adds nothing, a null role shows as
    empty, an unknown kind appends.

    Returns one row per conversation: ``conv_id`` and ``messages``, an array of
    ``(role, text)`` in turn order.  The log is shuffled once, by conversation.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    log = events.select("conv_id", "turn", "seq", "kind", role, text)
    replay = Window.partitionBy("conv_id").orderBy("turn", "seq", "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Pieces after the latest replacement make up the text.
    opened = F.sum((F.col("kind") == OPENING).cast("long")).over(replay)
    restarted = F.sum(F.col("kind").isin(*REPLACING).cast("long")).over(replay)
    numbered = log.select("*", opened.alias("message"), restarted.alias("version"))
    events_of = F.array_sort(F.collect_list(F.struct("seq", "role", "text", "version")))
    final = F.element_at("events", -1)["version"]
    messages = (
        numbered.groupBy("conv_id", "turn", "message").agg(events_of.alias("events"))
        .select("conv_id", F.struct(
            "turn", "message", F.element_at("events", 1)["role"].alias("role"),
            F.array_join(F.transform(F.filter("events", lambda e: e["version"] == final),
                                     lambda e: e["text"]), "").alias("text")).alias("one")))
    return (messages.groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("all"))
            .select("conv_id", F.transform("all", lambda m: F.struct(
                m["role"].alias("role"), m["text"].alias("text"))).alias("messages")))


def render(conversations: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Training text of every conversation and which parts of it carry loss.

    Returns ``conv_id``, ``formatted`` and ``loss_mask``: for each message of a
    trained role its place in the conversation (from 0) and the half-open
    character positions of its text within that rendered turn.  Positions are
    per turn so that reading the mask takes one pass however long the
    conversation is.
    """
    def turn(m: Column) -> Column:
        return F.concat(F.lit(TURN_START), escape(m["role"]), F.lit(TEXT_START),
                        escape(m["text"]), F.lit(TURN_END))

    def masked(m: Column, i: Column) -> Column:
        start = F.length(escape(m["role"])) + len(TURN_START + TEXT_START)
        return F.when(m["role"].isin(*trained_roles), F.struct(
            i.alias("turn"), start.alias("start"),
            (start + F.length(escape(m["text"]))).alias("end")))

    return conversations.select(
        "conv_id", F.array_join(F.transform("messages", turn), "").alias("formatted"),
        F.filter(F.transform("messages", masked), lambda s: s.isNotNull()).alias("loss_mask"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Messages and trained texts recovered from the rendered text and its mask.

    Adds ``messages`` as :func:`fold_events` gives them and ``trained``, the
    unescaped texts under the loss mask in order.
    """
    turns = F.slice(F.split("formatted", r"<\|im_end\|>", -1), 1,
                    F.greatest(F.size(F.split("formatted", r"<\|im_end\|>", -1)) - 1, F.lit(0)))

    def message(turn: Column) -> Column:
        parts = F.split(F.substring(turn, len(TURN_START) + 1, 2 ** 31 - 1), r"<\|im_sep\|>", 2)
        return F.transform(F.array(parts), lambda p: F.struct(
            unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))[0]

    return (rendered.withColumn("turns", turns)
            .withColumn("messages", F.transform("turns", message))
            .withColumn("trained", F.transform("loss_mask", lambda s: unescape(
                F.get("turns", s["turn"]).substr(s["start"] + 1, s["end"] - s["start"]))))
            .drop("turns"))


def conversation_digest(rendered: DataFrame) -> DataFrame:
    """Turn and loss digests of every conversation, read back from the rendered text."""
    turns = F.array_join(F.transform("messages", lambda m: F.concat(
        m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    loss = F.array_join("trained", "")
    return read_back(rendered).select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def message_events(conversations: DataFrame) -> DataFrame:
    """A table with one row per turn, as the event log that would have produced it."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), "turn",
                                F.lit(OPENING).alias("kind"), "role", "text")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Rebuild, render and digest every conversation of a turn table."""
    return conversation_digest(render(fold_events(message_events(conversations))))
