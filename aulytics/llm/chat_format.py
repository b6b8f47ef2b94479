"""Rendering conversations with a chat template and finding each turn in the result."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]  # role, text
Template = Callable[[list[Message]], str]

#: Turns of one stretch: longer conversations are first tried in stretches that go on from the last turn before.
MAX_TURNS = 64

_START, _END = "<|im_start|>", "<|im_end|>\n"


def escape(text: str) -> str:
    """Break up control strings: a backslash follows every ``<`` before ``|`` and every backslash is doubled."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def turn_marks(messages: list[Message]) -> str:
    """The default template: every turn between start and end marks, the role on its first line."""
    return "".join(f"{_START}{_one_line(role)}\n{escape(text)}{_END}" for role, text in messages)


def _one_line(role: str) -> str:
    return escape(role).replace("\n", "\\n")


def read_turns(text: str) -> list[Message]:
    """The messages of a conversation rendered by :func:`turn_marks`."""
    turns = [t.removesuffix(_END).split("\n", 1) for t in text.split(_START)[1:]]
    return [(unescape(role), unescape(body)) for role, body in turns]


#: A character that no template writes by itself: it shows where a message begins.
_PROBE = "\x00"


class HistoryRewritten(ValueError):
    """A template changed the text of earlier turns when a turn was added."""


@dataclass
class Rendered:
    """A formatted conversation: its text and each turn's span in it."""

    text: str = ""
    spans: list[tuple[int, int]] = field(default_factory=list)
    #: Where the message itself stands in each turn, without its marks.
    bodies: list[tuple[int, int]] = field(default_factory=list)


def render_turns(messages: list[Message], template: Template) -> Rendered:
    """Render every prefix of the conversation and take what each turn adds as its span.

    The template is a black box.  If a longer prefix doesn't start with the
    text of the shorter one, the template rewrites history and no span would
    be right, so :class:`HistoryRewritten` is raised.

    Rendering all prefixes takes time with the square of the turns.  A long
    conversation is therefore rendered in stretches, which only counts if they
    join to the text of the whole conversation.
    """
    if len(messages) > MAX_TURNS:
        with suppress(Exception):  # a template may refuse a stretch, such as one that begins with an answer
            out = _render_stretches(messages, template, MAX_TURNS)
            if out.text == template(messages):
                return out
    return _render_stretches(messages, template, max(1, len(messages)))


def _render_stretches(messages: list[Message], template: Template, turns: int) -> Rendered:
    out = Rendered()
    pieces: list[str] = []
    at = 0
    for first in range(0, len(messages), turns):
        head = messages[max(0, first - 1) : first]
        before = template(head) if head else ""
        for k in range(first, min(first + turns, len(messages))):
            now = template(head + messages[first : k + 1])
            if not now.startswith(before):
                raise HistoryRewritten(f"turn {k} changes the text before it")
            pieces.append(now[len(before) :])
            out.spans.append((at, at + len(pieces[-1])))
            role, text = messages[k]
            empty, probe = (template([*head, *messages[first:k], (role, t)]) for t in ("", _PROBE))
            start = _first_difference(probe, empty) - len(before)
            out.bodies.append((at + start, at + start + len(now) - len(empty)))
            at += len(pieces[-1])
            before = now
    out.text = "".join(pieces)
    return out


def _first_difference(probe: str, empty: str) -> int:
    """Where ``probe`` stops being the same as ``empty``, or the length of ``empty`` when one begins with the other.

    Halves are compared as a whole: a step for each character would take longer than the rendering.
    """
    same, end = 0, min(len(probe), len(empty))
    if probe[:end] == empty[:end]:
        return len(empty)
    while end - same > 1:  # the first ``same`` characters agree, the first ``end`` don't
        middle = (same + end) // 2
        if probe[same:middle] == empty[same:middle]:
            same = middle
        else:
            end = middle
    return same


def format_conversations(turns: DataFrame, template: Template = turn_marks, train_on: str = "assistant", conversation: str = "conv_id",
                         order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One training example per conversation: its formatted text and the spans under the loss mask.

    Turns are ordered by ``turn``, then role and text; null turns come first,
    and repeated rows stay.  A null role or text is empty.  ``loss_spans`` are
    the code points (start, end) of every message of the role ``train_on``.  A
    conversation is one example and so is put together in one task.
    """
    message = F.struct(F.col(order).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conversation).alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for messages in frame["messages"]:
                pairs = [(m["role"], m["text"]) for m in messages]
                done = render_turns(pairs, template)
                masked = [list(b) for (r, _), b in zip(pairs, done.bodies, strict=True) if r == train_on]
                rows.append((len(pairs), done.text, [list(s) for s in done.spans], masked))
            yield pd.concat([frame[["conv_id"]], pd.DataFrame(rows, frame.index, ["n_turns", "formatted", "turn_spans", "loss_spans"])], axis=1)

    return grouped.mapInPandas(run, "conv_id long, n_turns int, formatted string, turn_spans array<array<long>>, loss_spans array<array<long>>")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of what can be read back from the formatted text."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for conv_id, formatted, spans in zip(frame["conv_id"], frame["formatted"], frame["loss_spans"], strict=True):
                read = read_turns(formatted)
                loss = "".join(unescape(formatted[a:b]) for a, b in spans)
                body = "".join(f"{role}\n{text}\n" for role, text in read)
                rows.append((conv_id, len(read), _sha256(body), len(loss), _sha256(loss), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_conversations(turns).mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
