"""Render conversations for training, with round-trip validation.

A conversation is first rendered verbatim. A deterministic parser then recovers its turns. If they differ from
the source, rendering is retried at the next escape level. This leaves ordinary text unchanged and prevents
message content from injecting a turn. All logic is implemented as Spark expressions.

Grammar, where ``text`` contains no marker and is padded with one space at each end::

    conversation = { turn }
    turn         = opening text closing  |  other-opening text other-middle text other-closing

A marker inside a text is escaped by inserting a backslash after its first character. Text that already looks
escaped gets an extra backslash, and the parser removes one, which makes escaping reversible.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import readable
from duebook.llm.columns import let

VERBATIM, MARKERS_ESCAPED, LOOKALIKES_ESCAPED = ESCAPE_LEVELS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing markers for each known role, plus three fallback markers that include the role name."""

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        markers = self.markers
        if not all(re.fullmatch(r"[^\s\\]{2,}", marker) for marker in markers):
            raise ValueError(
                "a marker needs two or more characters, and no white space or backslash"
            )
        if sum(marker in other for marker in markers for other in markers) > len(
            markers
        ):
            raise ValueError("no marker may repeat or contain another")

    @property
    def markers(self) -> list[str]:
        return [
            marker for group in (*self.roles.values(), self.other) for marker in group
        ]

    def escape(self, text: Column, level: int) -> Column:
        """Escape content that conflicts with the markers at the given escape level."""
        if level == VERBATIM:
            return text
        backslashes = r"\\*+" if level == LOOKALIKES_ESCAPED else ""
        return F.regexp_replace(
            text, self._any_marker(rf"{{first}}(?={backslashes}{{rest}})"), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Remove one backslash from each escaped marker."""
        escaped_marker = self._any_marker(r"(?<={first}\\)(?=\\*+{rest})")
        return F.regexp_replace(text, rf"\\(?:{escaped_marker})", "")

    def pieces(self, turn: Column, level: int) -> Column:
        """Render a turn as a struct of ``role``, ``head`` (prefix), ``body`` (escaped text) and ``tail`` (suffix)."""
        opening, middle, closing = self.other
        head = F.concat(
            F.lit(f"{opening} "), self.escape(turn["role"], level), F.lit(f" {middle} ")
        )
        tail = F.lit(f" {closing}")
        for role, (opening, closing) in self.roles.items():
            head = F.when(turn["role"] == role, f"{opening} ").otherwise(head)
            tail = F.when(turn["role"] == role, f" {closing}").otherwise(tail)
        body = self.escape(turn["text"], level)
        return F.struct(
            turn["role"].alias("role"),
            head.alias("head"),
            body.alias("body"),
            tail.alias("tail"),
        )

    def parse(self, rendered: Column) -> Column:
        """Parse a rendered conversation into (``role``, ``text``) turns, or return null if it is malformed."""
        first_chars = "".join(_escape_regex(marker[0]) for marker in self.markers)
        text_pattern = rf"(?= )(?:[^{first_chars}]++|(?!{self._any_marker('{first}{rest}')}).)*+(?<= )"
        turn_patterns = (
            text_pattern.join(map(_escape_regex, group))
            for group in (*self.roles.values(), self.other)
        )
        turns = F.regexp_extract_all(
            rendered, F.lit(rf"\G(?:{'|'.join(turn_patterns)})"), 0
        )

        def parse_if_complete(matches: Column) -> Column:
            is_complete = F.octet_length(F.array_join(matches, "")) == F.octet_length(
                rendered
            )
            return F.when(is_complete, F.transform(matches, self._read_turn))

        return let(turns, parse_if_complete)

    def _read_turn(self, turn: Column) -> Column:
        def unwrap(text: Column, opening: str, closing: str) -> Column:
            return self.unescape(
                F.substring(
                    text, len(opening) + 2, F.length(text) - len(opening + closing) - 2
                )
            )

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), text.alias("text"))

        opening, middle, closing = self.other
        role = F.substring_index(turn, middle, 1)
        text = F.substring_index(turn, middle, -1)
        parsed = build_turn(unwrap(role, opening, ""), unwrap(text, "", closing))
        for name, markers in self.roles.items():
            parsed = F.when(
                turn.startswith(markers[0]),
                build_turn(F.lit(name), unwrap(turn, *markers)),
            ).otherwise(parsed)
        return parsed

    def _any_marker(self, fmt: str) -> str:
        """Build a regex for any marker by filling ``fmt`` with each marker's ``first`` character and the ``rest``."""
        suffixes: dict[str, list[str]] = {}
        for marker in self.markers:
            suffixes.setdefault(marker[0], []).append(_escape_regex(marker[1:]))
        return "|".join(
            fmt.format(first=_escape_regex(first), rest=f"(?:{'|'.join(group)})")
            for first, group in suffixes.items()
        )


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` in turn order.

    Conversations are split into parts of ``turns_per_part`` turn numbers to limit task memory; concatenating the
    parts in order gives the full text. Each output row has ``conv_id``, ``part``, ``text``, the ``loss_spans`` of
    the trained role's messages (zero-based ``start`` and ``length``, in code points), and the ``escape_level``
    that passed round-trip validation. If no level passes, the template is invalid and the job fails.

    A null text or role is treated as empty. Rows with the same turn number are all kept, ordered by role and text.
    Rows with a null turn come last, in a null part. Rows with a null ``conv_id`` form one conversation. Other
    columns are dropped.
    """
    turn = F.struct(
        "turn", readable("role").alias("role"), readable("text").alias("text")
    )
    sorted_turns = F.transform(
        F.array_sort(F.collect_list(turn)), lambda row: row.dropFields("turn")
    )
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    parts = conversations.groupBy("conv_id", part).agg(sorted_turns.alias("turns"))

    attempts = (
        _try_render(F.col("turns"), template, level, trained_role)
        for level in ESCAPE_LEVELS
    )
    rendered = F.coalesce(
        *attempts,
        F.raise_error(F.format_string("conversation %s doesn't parse back", "conv_id")),
    )
    return parts.select("conv_id", "part", F.inline(F.array(rendered)))


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the text of each loss span, then concatenate the results without a separator."""
    span_texts = F.transform(
        loss_spans, lambda span: F.substring(text, span["start"] + 1, span["length"])
    )
    return F.array_join(F.transform(span_texts, template.unescape), "")


def _try_render(
    turns: Column, template: ChatTemplate, level: int, trained_role: str
) -> Column:
    """Render ``turns`` at the given escape level, returning null if round-trip validation fails."""

    def render_and_validate(pieces: Column) -> Column:
        def validate_round_trip(text: Column) -> Column:
            spans = _loss_spans(pieces, trained_role)
            result = F.struct(
                text.alias("text"),
                spans.alias("loss_spans"),
                F.lit(level).alias("escape_level"),
            )
            return F.when(template.parse(text) == turns, result)

        rendered = F.transform(
            pieces, lambda piece: F.concat(piece["head"], piece["body"], piece["tail"])
        )
        return let(F.array_join(rendered, ""), validate_round_trip)

    return let(
        F.transform(turns, lambda turn: template.pieces(turn, level)),
        render_and_validate,
    )


def _loss_spans(pieces: Column, trained_role: str) -> Column:
    def build_state(end: Column, spans: Column) -> Column:
        return F.struct(end.alias("end"), spans.alias("spans"))

    def update_state(acc: Column, piece: Column) -> Column:
        start = acc["end"] + F.length(piece["head"])
        length = F.length(piece["body"])
        extended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(piece["role"] == trained_role, extended).otherwise(acc["spans"])
        return build_state(start + length + F.length(piece["tail"]), spans)

    empty_spans = F.array().cast("array<struct<start int, length int>>")
    return F.aggregate(pieces, build_state(F.lit(0), empty_spans), update_state)[
        "spans"
    ]


def _escape_regex(text: str) -> str:
    """Escape text so that it matches literally in a Java regex."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
