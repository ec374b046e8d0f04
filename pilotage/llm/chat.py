"""Format conversations for training: a role state machine, a declarative template and per-segment loss flags.

Everything is a DataFrame expression. One conversation becomes one text, so it must fit in a row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, the roles that are learned, and which role may follow which.

    `follows` maps a state (the last role, or "start") to the roles allowed next. Marks begin with `<`, which
    never occurs in escaped text.
    """

    open: str = "<turn "
    after_role: str = ">"
    close: str = "</turn>"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )


# Characters that marks are made of, and what stands for them inside texts. The backslash comes first.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, coded in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def format_chats(rows: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation: `formatted`, its `segments` (text, loss), and `in_order`.

    Turns are ordered by `turn` (null first), then role and text, so repeated turns stay and have a fixed place.
    Null roles and texts count as empty. A conversation that breaks the turn order is formatted all the same, with
    `in_order` false. Rows with a null conv_id form one conversation. Other columns are ignored.
    """
    template = template or ChatTemplate()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    allowed = F.array(*[F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles])

    def step(state: Column, turn: Column) -> Column:
        known = F.array_contains(allowed, F.concat_ws("\n", state, turn["role"]))
        return F.when(known, turn["role"]).otherwise(F.lit("refused"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def emit(turn: Column) -> Column:
        head = F.concat(F.lit(template.open), escape(turn["role"]), F.lit(template.after_role))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.learned)),
            segment(F.lit(template.close), F.lit(False)),
        )

    return chats.select(
        "conv_id",
        (F.aggregate("turns", F.lit("start"), step) != "refused").alias("in_order"),
        F.flatten(F.transform("turns", emit)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    template = template or ChatTemplate()

    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, template.after_role, 1)
        text = F.substr(turn, F.length(role) + len(template.after_role) + 1)
        return F.struct(
            unescape(F.substr(role, F.lit(len(template.open) + 1))).alias("role"), unescape(text).alias("text")
        )

    pieces = F.split(formatted, template.close.replace("\\", "\\\\"))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), parse)


def learned_text(segments: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def digest_chats(rows: DataFrame) -> DataFrame:
    """Format conversations and read them back: turn count, digests of all turns and of the learned text."""
    chats = format_chats(rows).select(
        "*", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
