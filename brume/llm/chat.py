"""Conversations as training text, with the assistant's words located for the loss.

The template is a black box from turns to text. Rendering ever longer openings of a
conversation and comparing each output with the one before locates every turn. If an output
does not begin with the one before, the template rewrites history, and no span in it can be
trusted. Within a turn, a second rendering with a probe in place of the text shows where the
text itself lies between the template's marks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
PROBE = ""


@dataclass(frozen=True)
class MarkedTurns:
    """A template that puts every turn between marks.

    Control strings inside a text get a backslash in front, and backslashes that already
    stand there are doubled, so ``restore`` gives back the exact text.
    """

    controls: Sequence[str] = ("<s>", "</s>", "[INST]", "[/INST]")

    @property
    def _control(self) -> str:
        return "|".join(map(re.escape, self.controls))

    def protect(self, text: str) -> str:
        return re.sub(rf"(\\*)({self._control})", lambda m: m[1] * 2 + "\\" + m[2], text)

    def restore(self, text: str) -> str:
        return re.sub(rf"(\\+)({self._control})", lambda m: m[1][: len(m[1]) // 2] + m[2], text)

    def __call__(self, turns: Sequence[Turn]) -> str:
        return "".join(
            f"<s>{self.protect(role.replace('%', '%25').replace(chr(10), '%0A'))}\n{self.protect(text)} </s>\n" for role, text in turns
        )

    def read(self, formatted: str) -> list[Turn]:
        """The turns of a formatted conversation."""
        marked = re.findall(r"(?<!\\)<s>([^\n]*)\n(.*?) (?<!\\)</s>\n", formatted, re.DOTALL)
        return [(self.restore(role).replace("%0A", "\n").replace("%25", "%"), self.restore(text)) for role, text in marked]


def locate_turns(template: Callable[[Sequence[Turn]], str], turns: Sequence[Turn], roles: Sequence[str]) -> tuple[str, list[tuple[int, int]], bool]:
    """The formatted conversation, the spans of texts by ``roles`` in it, and whether history was rewritten.

    Spans are empty if it was, or if the template changes what surrounds a text with the text.
    """
    before, spans = template([]) if turns else "", []
    for i, (role, text) in enumerate(turns, 1):
        after = template(turns[:i])
        if not after.startswith(before):
            return template(turns), [], True
        if role in roles:
            probe = PROBE
            while probe in after:
                probe += PROBE
            head, found, tail = template([*turns[: i - 1], (role, probe)]).partition(probe)
            if not (found and after.startswith(head) and after.endswith(tail)) or len(head) < len(before):
                return template(turns), [], True
            spans.append((len(head), len(after) - len(tail)))
        before = after
    return before, spans, False


def format_conversations(
    conversations: DataFrame, template: Callable[[Sequence[Turn]], str] = MarkedTurns(), roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans and rewrites_history.

    ``loss_spans`` are the places [start, stop) of the texts to learn from, in characters.
    Turns stand in the order of turn, then role and text; repeated rows are turns like any
    other. A null role or text is an empty one, and rows without conv_id form one
    conversation. A conversation's turns are read one after the other by one task, which
    holds that conversation only.
    """

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(turns(batches), key=lambda row: row[0]):
            formatted, spans, rewrites = locate_turns(template, [(role, text) for _, role, text in rows], roles)
            spans = [{"start": a, "stop": b} for a, b in spans]
            yield pa.RecordBatch.from_arrays([
                pa.array([conv_id], pa.int64()), pa.array([formatted]),
                pa.array([spans], pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array([rewrites]),
            ], ["conv_id", "formatted", "loss_spans", "rewrites_history"])

    ordered = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    )
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        render, "conv_id long, formatted string, loss_spans array<struct<start:long,stop:long>>, rewrites_history boolean"
    )


def summarise_formatted(formatted: DataFrame, template: MarkedTurns = MarkedTurns()) -> DataFrame:
    """Digests of formatted conversations, read back from their text and loss spans.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break for each turn),
    loss_chars and loss_sha256 (of all text under the loss, unescaped), formatted_chars.
    """
    from hashlib import sha256

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, turns = row["formatted"], template.read(row["formatted"])
                loss = "".join(template.restore(text[s["start"] : s["stop"]]) for s in row["loss_spans"])
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((
                    row["conv_id"], len(turns), sha256(whole.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text),
                ))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return formatted.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
