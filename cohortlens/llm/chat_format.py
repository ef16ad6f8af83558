"""Format conversations for training with any chat template.

A template is a plain function from turns to text, and nothing is assumed
about its marks.  Conversations are rendered turn by turn: comparing the text
of one prefix with the next shows where a turn begins and ends, and whether
the template changes what it wrote before.  Two short probes in place of a
turn's text show where the text lies within the turn's marks.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.corpus import map_batches

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END = "<|im_start|>", "<|im_end|>"
FORMATTED_DDL = "conv_id long, text string, loss_spans array<struct<start:long,end:long>>, rewrites_history boolean"
FORMATTED = pa.schema([("conv_id", pa.int64()), ("text", pa.string()),
                       ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                       ("rewrites_history", pa.bool_())])
BATCH_CHARS = 8 << 20
CONTEXT = 6  # earlier turns rendered with each turn of a long conversation


def escape(text: str) -> str:
    """Put a backslash into every '<|', so that no text can hold a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: start mark, role, line break, text, end mark."""
    def name(role: str) -> str:
        return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return "".join(f"{START}{name(role)}\n{escape(text)}{END}\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that marked_turns wrote."""
    def role(name: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    found = re.finditer(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", formatted, re.DOTALL)
    return [(role(m[1]), unescape(m[2])) for m in found]


def _standing_in(turns: list[Turn], context: int) -> list[Turn]:
    """The first and the latest of some turns; an even number between is left out, so that roles still alternate."""
    return turns[:1] + turns[1 + max(0, len(turns) - 1 - context) // 2 * 2:]


def _appended(turns: list[Turn], template: Template, context: int) -> tuple[str, list[tuple[int, int]]] | None:
    """The formatted conversation and where each turn's text lies in it; None if a turn doesn't just append."""
    now = template([])
    pieces, size, spans = [now], len(now), []
    for i, (role, text) in enumerate(turns):
        earlier = _standing_in(turns[:i], context) if i > context else turns[:i]
        done = now if len(earlier) == i else template(earlier)
        now = template([*earlier, (role, text)])
        probes = [template([*earlier, (role, letter)]) for letter in "xy"]
        if not now.startswith(done) or not probes[0].startswith(done):
            return None
        start = len(os.path.commonprefix([p[len(done):] for p in probes]))
        after = len(probes[0]) - len(done) - start - 1
        spans.append((size + start, size + len(now) - len(done) - after))
        pieces.append(now[len(done):])
        size += len(pieces[-1])
        if i > context and (i + 1 == len(turns) or (i + 1) & i == 0):
            now = template(turns[:i + 1])
            if now != "".join(pieces):
                return None
            pieces = [now]
    return "".join(pieces), spans


def text_spans(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int]], bool]:
    """The formatted conversation, where each turn's text lies in it, and
    whether the template rewrote earlier turns (then there are no spans).

    In a long conversation the first and the latest turns stand in for all
    earlier ones, so the time grows with its length.  The whole text is
    compared each time the number of turns has doubled, and at the end; where
    it differs, every prefix is rendered whole.
    """
    found = _appended(turns, template, CONTEXT) or _appended(turns, template, len(turns))
    return (*found, False) if found else (template(turns), [], True)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[Turn]]]:
    started, conv, turns = False, None, []
    for batch in batches:
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if started and conv_id != conv:
                yield conv, turns
                turns = []
            started, conv = True, conv_id
            turns.append((role or "", text or ""))
    if started:
        yield conv, turns


def _format(batches: Iterator[pa.RecordBatch], template: Template, learn: str) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for conv_id, turns in _conversations(batches):
        text, spans, rewrites = text_spans(turns, template)
        loss = [{"start": a, "end": b} for (role, _), (a, b) in zip(turns, spans) if role == learn]
        rows.append({"conv_id": conv_id, "text": text, "loss_spans": loss, "rewrites_history": rewrites})
        held += len(text)
        if held > BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(rows, FORMATTED)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, FORMATTED)


def format_conversations(conversations: DataFrame, template: Template = marked_turns,
                         learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, text, loss_spans, rewrites_history.

    conversations has conv_id, turn, role and text, one row per turn; turns
    with the same number follow in order of role and text.  Null roles and
    texts count as empty.  loss_spans are the code-point ranges of `text` that
    hold what the `learn` role said; a template that rewrites earlier turns
    gets none and is flagged.  A task holds one conversation at a time.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    turns = turns.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return map_batches(turns, _format, FORMATTED_DDL, template=template, learn=learn)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {k: [] for k in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                                "formatted_chars")}
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("loss_spans").to_pylist()):
            turns = read_turns(text)
            learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
            out["n_turns"].append(len(turns))
            out["turns_sha256"].append(hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest())
            out["loss_chars"].append(len(learned))
            out["loss_sha256"].append(hashlib.sha256(learned.encode()).hexdigest())
            out["formatted_chars"].append(len(text))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, out.values())],
                                         names=["conv_id", *out])


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return sizes and digests of what was read."""
    return map_batches(format_conversations(conversations).select("conv_id", "text", "loss_spans"), _digest,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                       "formatted_chars long")
