"""Format conversations for training: checked turn order, marked turns, loss flags.

A template says how a turn is marked and which roles a model learns from. A finite-state
machine over the roles says whether the turns come in a valid order; a conversation in
another order is still formatted and says where it first went wrong.

Inside roles and texts, every backslash is doubled and every control string is broken by
a single backslash after its first character, so a formatted conversation can be cut at
its control strings and each text read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around a turn, the roles under the loss, and the allowed order.

    A turn reads ``turn_start role role_end text turn_end``. ``reserved`` lists further
    strings that must never appear in a text as they are. ``order`` maps each state (the
    role before, or ``start``) to the roles that may follow; ``last`` lists the roles that
    may end a conversation.
    """

    turn_start: str = "<s>"
    role_end: str = "[/ROLE]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learned: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",),
        "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)

    @property
    def control_strings(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Break all control strings in ``text``; :func:`unescape` restores it."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in template.control_strings:
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Drop single backslashes and halve doubled ones."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()
                         ) -> DataFrame:
    """One row per conversation from rows of ``conv_id, turn, role, text``.

    Columns: ``conv_id``, ``segments`` (array of ``text, loss`` whose texts, joined, are the
    formatted conversation), ``first_invalid_turn`` (the number from 1 of the first turn
    that breaks the order, one more than the number of turns if the last turn may not end a
    conversation, null if all is valid). Turns follow ``turn`` (null first), then role and
    text; repeated rows count as turns of their own. Null roles and texts count as empty.

    The result holds each conversation in one row, so one conversation must fit in a task.
    """
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    return turns.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
        _first_invalid(F.col("turns.role"), template).alias("first_invalid_turn"))


def _segments(turn: Column, template: ChatTemplate) -> Column:
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    head = F.concat(F.lit(template.turn_start), escape(turn.role, template),
                    F.lit(template.role_end))
    return F.array(segment(head, F.lit(False)),
                   segment(escape(turn.text, template), turn.role.isin(*template.learned)),
                   segment(F.lit(template.turn_end), F.lit(False)))


def _first_invalid(roles: Column, template: ChatTemplate) -> Column:
    def may_follow(before: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for state, following in template.order.items():
            allowed = allowed | ((before == state) & role.isin(*following))
        return allowed

    before = F.concat(F.array(F.lit("start")), roles)
    wrong = F.filter(
        F.transform(roles, lambda role, i: F.when(~may_follow(before[i], role), i + 1)),
        lambda place: place.isNotNull())
    ends_well = F.element_at(roles, -1).isin(*template.last)
    return F.coalesce(F.get(wrong, F.lit(0)), F.when(~ends_well, F.size(roles) + 1))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (array of ``role, text``) that a formatted conversation holds."""
    turns = F.filter(F.split(formatted, re.escape(template.turn_end)), lambda t: t != "")

    def read(turn: Column) -> Column:
        body = F.substring(turn, len(template.turn_start) + 1, 2**31 - 1)
        halves = F.split(body, re.escape(template.role_end), 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(turns, read)


def conversation_digests(rows: DataFrame, template: ChatTemplate = ChatTemplate()
                         ) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line feed, text, line
    feed of each turn), ``loss_chars`` and ``loss_sha256`` (of the text under the loss,
    unescaped), ``formatted_chars``, ``first_invalid_turn``.
    """
    formatted = format_conversations(rows, template).select(
        "conv_id", "first_invalid_turn",
        F.array_join("segments.text", "").alias("formatted"),
        unescape(F.array_join(F.filter("segments", lambda s: s.loss).getField("text"), "")
                 ).alias("learned"))
    turns = formatted.withColumn("turns", read_turns(F.col("formatted"), template))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform(
            "turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""),
            256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "first_invalid_turn")
