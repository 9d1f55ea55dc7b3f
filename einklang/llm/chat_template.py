"""Format conversations as training text with a loss mask, and parse them back, using SQL functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    A control string inside a role or text is escaped by inserting a backslash after its first
    character, even if backslashes are already there. All other text is unchanged. This prevents
    message content from injecting a turn.

    Attributes:
        reserved: Additional strings to escape, such as control strings from other templates that the
            model's tokenizer recognizes.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & {*control[1:]}:
                raise ValueError(
                    f"{control!r} could be confused with an escaped or adjacent control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column | str) -> Column:
        """Escape all control strings in the text. Null becomes an empty string."""
        return regexp_replace(coalesce(text, lit("")), self._openings(r"\\*"), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        """Reverse the escaping applied by :meth:`escape`."""
        return regexp_replace(text, "(" + self._openings(r"\\+") + r")\\", "$1")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into one struct of ``role`` and ``text`` per turn."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                substring_index(turn, self.role_end, side) for side in (1, -1)
            )
            role = substr(role, lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_spans(self, formatted: Column | str, spans: Column | str) -> Column:
        """Extract and unescape the text of each span in a formatted conversation."""

        def read_span(utf32: Column, span: Column) -> Column:
            span_bytes = substr(
                utf32, (4 * span.start + 1).cast("int"), (4 * span.length).cast("int")
            )
            return self.unescape(
                decode(concat(lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")
            )

        # UTF-32 uses four bytes per code point, so spans can be located without scanning from the start.
        encoded = array(encode(formatted, "UTF-32"))
        return transform(
            encoded, lambda utf32: transform(spans, lambda span: read_span(utf32, span))
        )[0]

    def _openings(self, backslashes: str) -> str:
        """Build a regex matching a control string's first character when ``backslashes`` follows it."""
        return "|".join(
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self.controls
        )


def format_branches(
    branches: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Format each branch from :func:`einklang.llm.reply_trees.select_top_branches` as a conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, the ``formatted`` text and its ``loss_spans``:
    the zero-based ``start`` and the ``length``, in code points, of each ``trained_role`` message. A null
    role or text is rendered as an empty string. Each branch becomes a single string, so it must fit in
    a task's memory.
    """
    branch_keys = ["conv_id", "branch"]
    header = concat(
        lit(template.turn_start), template.escape("role"), lit(template.role_end)
    )
    turns = branches.select(
        *branch_keys,
        "branch_score",
        "position",
        "role",
        header.alias("head"),
        template.escape("text").alias("body"),
    )
    rendered_turn = concat("head", "body", lit(template.turn_end))
    running_window = (
        Window.partitionBy(*branch_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.length("body").cast("long")
    start = (
        F.sum(F.length(rendered_turn)).over(running_window)
        - len(template.turn_end)
        - length
    )
    turns_with_spans = turns.withColumn(
        "span", struct(start.alias("start"), length.alias("length"))
    )

    sorted_turns = sort_array(
        collect_list(struct("position", rendered_turn.alias("written")))
    )
    loss_span = when(col("role") == trained_role, col("span"))
    return turns_with_spans.groupBy(*branch_keys).agg(
        F.max("branch_score").alias("branch_score"),
        array_join(sorted_turns["written"], "").alias("formatted"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )
