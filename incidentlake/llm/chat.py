"""Formats conversations for training, with a loss mask.

A template states, for each role, what stands before and after a turn and whether its
text counts for the loss. A finite-state machine over the roles checks the order of
turns. Control strings inside texts are broken up by a backslash, and backslashes are
doubled, so that the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How a role's turns are written."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Turn markers by role, the markers of roles that it does not name, and the allowed order.

    ``follows`` maps a state, the role of the turn before ("" at the start), to
    the roles that may come next; ``ends`` holds the roles that may come last.
    """

    roles: dict[str, Turn]
    other: Turn
    name_end: str
    follows: dict[str, tuple[str, ...]] = field(default_factory=dict)
    ends: tuple[str, ...] = ()

    def control_strings(self) -> list[str]:
        turns = [*self.roles.values(), self.other]
        return sorted({s for t in turns for s in (t.before, t.after)} | {self.name_end}, key=lambda s: (-len(s), s))


INSTRUCTION_TEMPLATE = Template(
    roles={
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    other=Turn("[ROLE]", "[/TURN]"),
    name_end="[/ROLE]",
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    ends=("user", "assistant"),
)


def valid_order(roles: Iterable[str], template: Template) -> bool:
    """Whether the state machine accepts the roles; no turns at all are not accepted."""
    state = ""
    for role in roles:
        if role not in template.follows.get(state, ()):
            return False
        state = role
    return state in template.ends


def _escaped(text: str, controls: re.Pattern) -> str:
    return controls.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def _unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _any_of(strings: Iterable[str]) -> re.Pattern:
    return re.compile("|".join(map(re.escape, strings)))


def segments(turns: Iterable[tuple[str, str]], template: Template) -> list[tuple[str, bool]]:
    """Text segments of a conversation, given as (role, text), with their loss flags."""
    controls = _any_of(template.control_strings())
    out = []
    for role, text in turns:
        turn = template.roles.get(role)
        opening = turn.before if turn else template.other.before + _escaped(role, controls) + template.name_end
        turn = turn or template.other
        out += [(opening, False), (_escaped(text, controls), turn.loss), (turn.after, False)]
    return out


def read_back(formatted: str, template: Template) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation."""
    opening = {turn.before: (role, turn.after) for role, turn in template.roles.items()}
    opening[template.other.before] = (None, template.other.after)
    starts = _any_of(sorted(opening, key=len, reverse=True))
    turns, at = [], 0
    while at < len(formatted):
        mark = starts.match(formatted, at)
        if not mark:
            raise ValueError(f"no turn starts at character {at}")
        role, after = opening[mark[0]]
        at = mark.end()
        if role is None:
            end = formatted.index(template.name_end, at)
            role, at = _unescaped(formatted[at:end]), end + len(template.name_end)
        end = formatted.index(after, at)
        turns.append((role, _unescaped(formatted[at:end])))
        at = end + len(after)
    return turns


def format_conversations(
    conversations: DataFrame, template: Template = INSTRUCTION_TEMPLATE, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted``, ``loss_spans`` and ``valid``.

    ``loss_spans`` holds (start, length) in characters of the parts of ``formatted`` that
    count for the loss. Turns are ordered by number, NULL first, then by role and
    text; repeated rows are repeated turns. A NULL role or text is empty. A
    conversation whose turns break the template's order is formatted as well, with
    ``valid`` false. Rows with a NULL id form one conversation.
    """
    turns = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )

    @F.udf("struct<formatted: string, loss_spans: array<struct<start: bigint, length: bigint>>, valid: boolean>", useArrow=True)
    def written(rows):
        parts, spans, at = [], [], 0
        for text, loss in segments([(r["role"], r["text"]) for r in rows], template):
            if loss:
                spans.append((at, len(text)))
            parts.append(text)
            at += len(text)
        return "".join(parts), spans, valid_order([r["role"] for r in rows], template)

    grouped = conversations.groupBy(F.col(id_col)).agg(F.array_sort(F.collect_list(turns)).alias("turns"))
    return grouped.select(id_col, written("turns").alias("w")).select(id_col, "w.*")


def digest_formatted(formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE, id_col: str = "conv_id") -> DataFrame:
    """Digests of conversations as read back from their formatted text.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_sha256`` covers the text under the loss mask, unescaped.
    """
    import hashlib

    @F.udf("struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, formatted_chars: bigint>", useArrow=True)
    def digests(text, spans):
        turns = read_back(text, template)
        learned = "".join(_unescaped(text[s["start"] : s["start"] + s["length"]]) for s in spans)
        whole = "".join(f"{role}\n{said}\n" for role, said in turns)
        return (
            len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text),
        )

    return formatted.select(id_col, digests("formatted", "loss_spans").alias("d")).select(id_col, "d.*")
