"""Render conversations as training text with a loss mask, in a format that can be parsed back losslessly."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.arrays import evaluate_once
from playlens.llm import spans
from playlens.llm.reply_trees import select_best_branches

_ESCAPE_PREFIX = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``role_open + role + role_close + text + turn_end``.

    These delimiters, the ``reserved`` strings and ``&#`` are control strings. Inside a role or text, each is escaped
    by replacing its first character with a character reference such as ``&#60;``. This prevents a message from
    injecting a turn and leaves other text unchanged.
    """

    role_open: str = "<|"
    role_close: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.controls[1:]:
            if not control or re.search(r"[&#;]|^\d", control):
                raise ValueError(
                    f"The control string {control!r} is empty or could be part of an escape"
                )
        for marker in (self.role_close, self.turn_end):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"The marker {marker!r} ends as it begins, so the end of a text could start it early"
                )

    @property
    def controls(self) -> list[str]:
        """The control strings to escape, starting with the escape prefix itself."""
        return [
            _ESCAPE_PREFIX,
            *(
                text.strip()
                for text in (
                    self.role_open,
                    self.role_close,
                    self.turn_end,
                    *self.reserved,
                )
            ),
        ]

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        for control in self.controls:
            text = F.regexp_replace(
                text,
                f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})",
                _to_char_reference(control[0]),
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing ``escape``."""
        for character in reversed(
            dict.fromkeys(control[0] for control in self.controls)
        ):
            text = F.replace(
                text, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``(role, text)`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.role_open) + 1)),
                _escape_regex(self.role_close),
                2,
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.filter(
                F.split(formatted, _escape_regex(self.turn_end)),
                lambda turn: turn != "",
            ),
            parse_turn,
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each span in the loss mask."""

        def extract_span(data: Column, span: Column) -> Column:
            return self.unescape(
                F.substr(data, span["start"] + 1, span["stop"] - span["start"]).cast(
                    "string"
                )
            )

        return evaluate_once(
            formatted.cast("binary"),
            lambda data: F.transform(loss_spans, lambda s: extract_span(data, s)),
        )


def format_reply_trees(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), n_branches: int = 1
) -> DataFrame:
    """Return ``(conv_id, branch, branch_score, formatted, loss_spans)`` for the best branches of each conversation.

    See ``select_best_branches`` for the ``messages`` schema and how malformed messages are handled. ``loss_spans``
    holds the UTF-8 byte offsets of the trained roles' texts; empty text yields an empty span. Only one branch is held
    in memory at a time, regardless of tree size.
    """
    header = F.concat(
        F.lit(template.role_open),
        template.escape(F.col("role")),
        F.lit(template.role_close),
    )
    turns = select_best_branches(messages, n_branches).withColumns(
        {"header": header, "text": template.escape(F.col("text"))}
    )
    branch_keys = ["conv_id", "branch"]
    turn_text = F.concat("header", "text", F.lit(template.turn_end))
    stop = F.sum(F.octet_length(turn_text)).over(
        Window.partitionBy(*branch_keys).orderBy("turn")
    )
    stop -= len(template.turn_end.encode())
    loss_span = F.when(
        F.col("role").isin(*template.trained_roles),
        spans.span(stop - F.octet_length("text"), stop),
    )
    rendered_turns = turns.withColumns(
        {"numbered": F.struct("turn", turn_text.alias("piece")), "loss": loss_span}
    )
    return rendered_turns.groupBy(*branch_keys).agg(
        F.first("branch_score").alias("branch_score"),
        F.array_join(F.sort_array(F.collect_list("numbered"))["piece"], "").alias(
            "formatted"
        ),
        F.sort_array(F.collect_list("loss")).alias("loss_spans"),
    )


def audit_formatting(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return lengths and checksums for validation against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256`` hashes the texts
    in the loss mask, concatenated without a separator. Lengths are in code points.
    """
    loss_text = F.array_join(
        template.masked_texts(F.col("formatted"), F.col("loss_spans")), ""
    )
    parsed = formatted.withColumns(
        {"turns": template.parse(F.col("formatted")), "masked": loss_text}
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def _to_char_reference(character: str) -> str:
    return f"{_ESCAPE_PREFIX}{ord(character)};"


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
