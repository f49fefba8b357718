"""Turning chat logs into training text with a loss mask, by built-in functions alone.

A log has one row per event:

conv_id     the conversation
turn        the place of the message in the conversation
message_id  tells apart messages that claim the same turn
seq         the order of events; an event delivered again repeats it
kind        `start`, `delta`, `edit`, `regenerate` or `delete`
role        who speaks; the message takes the last role that its events name
text        what a delta appends; after any other kind, the message's whole text so far
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    first,
    floor,
    lag,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from scorekeep.llm.corpus import sanitize_text

EVENT_KINDS = ("start", "delta", "edit", "regenerate", "delete")
TURNS_PER_PART = 512
LAST_PART = 2**63 - 1

PART_KEY = ("conv_id", "part")
MESSAGE_KEY = (*PART_KEY, "turn", "message_id")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `opening`, role, `separator`, text, `closing`.

    These three and the `reserved` strings are control strings. Where one occurs in a role or a
    text, a backslash is put after its first character. One that already has backslashes there gets
    one more, so the escape can always be undone.
    """

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        unfit = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            longer = sum(other.startswith(control) for other in self.controls)
            if (
                len(control) < 2
                or control[0] == "\\"
                or unfit & set(control[1:])
                or longer > 1
            ):
                raise ValueError(
                    f"the control string {control!r} could be confused with another"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def _first_character(self) -> str:
        """A pattern that captures the first character of a control string, escaped or not."""
        options = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        return f"({'|'.join(options)})"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_character(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_character() + r"\\", "$1")

    def turns(self, formatted: Column) -> Column:
        """Read a formatted text back as an array of `role` and `text`."""

        def parse(turn: Column) -> Column:
            inside = substr(turn, lit(len(self.opening) + 1))
            fields = split(inside, re.escape(self.separator))
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """An array of the unescaped texts that the loss mask covers."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substr(formatted, span.start + 1, span.end - span.start)
            ),
        )


def concat_in_order(text: Column, position: str) -> Column:
    """An aggregate: the values of `text`, joined in order of the column `position`."""
    pieces = collect_list(struct(position, text.alias("piece")))
    return concat_ws("", sort_array(pieces).piece)


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Fold a log into its messages: `conv_id`, `part`, `turn`, `role` and `text`.

    The log is partitioned by conversation, and a long conversation further by `part`, a run of
    `turns_per_part` turns. Only the events that make up a final text are ever gathered.
    """
    part = coalesce(floor(col("turn") / turns_per_part), lit(LAST_PART)).alias("part")
    log = events.filter(col("kind").isin(*EVENT_KINDS)).select(
        "conv_id",
        part,
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        sanitize_text().alias("text"),
    )
    order = [desc(name) for name in ("seq", "kind", "role", "text")]
    newest_first = Window.partitionBy(*MESSAGE_KEY).orderBy(*order)
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fresh = coalesce(col("seq") != lag("seq").over(newest_first), lit(True))
    standing = count(when(col("kind") != "delta", 1)).over(later) == 0
    judged = log.repartition(*PART_KEY).withColumns(
        {
            "live": fresh & standing,
            "speaker": first("role", ignorenulls=True).over(everything),
        }
    )
    messages = (
        judged.filter("live")
        .groupBy(*MESSAGE_KEY)
        .agg(
            coalesce(first("speaker"), lit("")).alias("role"),
            concat_in_order(col("text"), "seq").alias("text"),
            bool_or(col("kind") == "delete").alias("deleted"),
        )
    )
    return messages.filter("NOT deleted").select(*PART_KEY, "turn", "role", "text")


def render(
    messages: DataFrame, template: ChatTemplate, trained_role: str = "assistant"
) -> DataFrame:
    """Write out each part of the result of `final_messages`, and mask what `trained_role` says."""
    role = template.escape(col("role"))
    turns = messages.select(
        *PART_KEY,
        "turn",
        "role",
        "text",
        concat(lit(template.opening), role, lit(template.separator)).alias("header"),
        template.escape(col("text")).alias("body"),
    ).withColumn("written", concat("header", "body", lit(template.closing)))
    in_order = Window.partitionBy(*PART_KEY).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    so_far = F.sum(length("written")).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = turns.withColumn("end", so_far - len(template.closing))
    span = struct((col("end") - length("body")).alias("start"), "end")
    trained_span = when(col("role") == trained_role, span)
    return placed.groupBy(*PART_KEY).agg(
        concat_in_order(col("written"), "end").alias("formatted"),
        sort_array(collect_list(trained_span)).alias("loss_spans"),
    )


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Per conversation and part: the `formatted` text, and in `loss_spans` the assistant's texts.

    Spans count code points from 0 and exclude the end. A conversation is its parts in order; most
    have one. Texts of any length are kept whole.

    A null role or text is empty. A null turn comes last, a null `seq` first, and null ids are ids
    like any other. Of events that repeat a `seq` one counts, and events of an unknown or null kind
    don't. Messages of the same turn are all kept, in order of role and text. Other columns are
    ignored, and an empty log gives an empty result.
    """
    return render(reconstruct_messages(events, turns_per_part), template)
