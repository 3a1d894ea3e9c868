"""A reversible chat template that escapes control tokens so text cannot inject turn markers."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.text import ColumnOrName

# Spark locates a code point by scanning from the start of the string, so long texts are chunked.
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, role, `role_end`, text and `turn_end`.

    A control token inside a role or text is escaped by inserting a backslash after its first
    character. Tokens that already have backslashes there get one more, so removing one always
    restores the original. All other text is left unchanged.

    Attributes:
        reserved: Additional strings that a tokenizer would treat as control tokens.
        loss_role: The role whose text is included in the training loss.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    loss_role: str = "assistant"

    def __post_init__(self):
        special_chars = {control[:1] for control in self.controls} | {"\\"}
        for control in self.controls:
            if (
                len(control) < 2
                or control[0] == "\\"
                or special_chars & set(control[1:])
            ):
                raise ValueError(
                    f"the control string {control!r} cannot be escaped unambiguously"
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"the control string {control!r} begins another")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens, which must not appear unescaped inside a turn."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: ColumnOrName) -> Column:
        """The text with its control strings defused; empty for null."""
        text = F.coalesce(text, F.lit(""))
        first_chars = sorted({control[0] for control in self.controls})
        may_contain_control = reduce(or_, map(text.contains, first_chars))
        escaped = F.regexp_replace(text, self._inside_controls(""), r"\\")
        return F.when(may_contain_control, escaped).otherwise(text)

    def unescape(self, text: ColumnOrName) -> Column:
        """Reverse `escape` to restore the original text."""
        unescaped = F.regexp_replace(text, self._inside_controls(r"\\"), "")
        return F.coalesce(F.when(F.contains(text, F.lit("\\")), unescaped), text)

    def render(self, turns_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Render turn rows (`turn`, `role`, `text`) into one row per conversation, keyed by `keys`.

        Returns the keys, the `formatted` text and its `loss_spans`. Each `loss_role` turn has a
        span with the zero-based `start` and the `length` of its escaped text, in code points and
        excluding turn markers.
        """
        header = F.concat(
            F.lit(self.turn_start), self.escape("role"), F.lit(self.role_end)
        )
        escaped_df = turns_df.select(
            *keys, "turn", "role", header, self.escape("text")
        ).toDF(*keys, "turn", "role", "opening", "body")
        length = F.length("body")
        window = (
            Window.partitionBy(*keys)
            .orderBy("turn")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end = F.sum(F.length("opening") + length + len(self.turn_end)).over(window)
        start = (end - len(self.turn_end) - length).cast("int")
        span = F.struct(start.alias("start"), length.alias("length"))
        turn = F.struct(
            "turn",
            F.concat("opening", "body", F.lit(self.turn_end)).alias("text"),
            F.when(F.col("role") == self.loss_role, span).alias("span"),
        )
        return (
            escaped_df.select(*keys, turn.alias("turn"))
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select(
                *keys,
                F.concat_ws("", "turns.text").alias("formatted"),
                F.array_compact("turns.span").alias("loss_spans"),
            )
        )

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """Parse a formatted conversation into the original `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            content = F.substr(turn, F.lit(len(self.turn_start) + 1))
            parts = F.split(content, re.escape(self.role_end))
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_loss_texts(
        self, formatted: ColumnOrName, loss_spans: ColumnOrName
    ) -> Column:
        """Extract the unescaped text of each loss span, in time linear in the number of spans."""

        def extract_span(span: Column, chunks: Column) -> Column:
            start, length = span["start"], span["length"]
            first, last = (
                (pos / _CHUNK_CHARS).cast("int") for pos in (start, start + length)
            )
            span_chunks = F.transform(
                F.sequence(first, last), lambda index: F.get(chunks, index)
            )
            return F.substring(
                F.concat_ws("", span_chunks), start % _CHUNK_CHARS + 1, length
            )

        def extract_all_spans(chunks: Column) -> Column:
            return F.transform(loss_spans, lambda span: extract_span(span, chunks))

        # Wrap the chunks in a single-element array so they are computed once, not once per span.
        wrapped_chunks = F.array(
            F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
        )
        return F.transform(
            F.transform(wrapped_chunks, extract_all_spans)[0], self.unescape
        )

    def _inside_controls(self, pattern: str) -> str:
        """`pattern` after the first character of a control string, however often it is escaped."""
        return "|".join(
            rf"(?<={re.escape(control[0])}){pattern}(?=\\*+{re.escape(control[1:])})"
            for control in self.controls
        )


def compute_conversation_digests(
    rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered conversations and summarise each with counts and SHA-256 digests.

    `turns_sha256` hashes every turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` are computed over the concatenated text of the loss spans.
    """
    keys = rendered_df.drop("formatted", "loss_spans").columns
    parsed_df = rendered_df.select(
        *keys,
        template.read_turns("formatted").alias("turns"),
        F.concat_ws("", template.read_loss_texts("formatted", "loss_spans")).alias(
            "learned"
        ),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return parsed_df.select(
        *keys,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
