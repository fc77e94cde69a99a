"""Turn chat records of many layouts into one template with a loss mask.

A record is a JSON object. Its fingerprint, a hash of its nested field paths,
selects a declarative mapping to canonical turns of role and text.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.session import ship_package

Turns = list[tuple[str, str]]


class Field(NamedTuple):
    """One turn: the text at ``path``, said by ``role``. Parts at further paths follow after a blank line."""

    role: str
    path: str
    more: tuple[str, ...] = ()


class Messages(NamedTuple):
    """A turn for each object in the list at ``path``."""

    path: str
    role: str
    text: str
    names: tuple[tuple[str, str], ...] = ()


class Layout(NamedTuple):
    """How records with exactly the mapped fields, ``optional`` ones or not, become turns."""

    name: str
    turns: tuple[Field | Messages, ...]
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> Iterator[str]:
        """Of every record that this layout describes."""
        paths: set[str] = set()
        for t in self.turns:
            paths |= {f"{t.path}[].{t.role}", f"{t.path}[].{t.text}"} if isinstance(t, Messages) else {t.path, *t.more}
        for k in range(len(self.optional) + 1):
            for absent in combinations(self.optional, k):
                yield fingerprint(paths - set(absent))


LAYOUTS = (
    Layout("messages", (Messages("messages", "role", "content"),), ("messages[].content", "messages[].role")),
    Layout(
        "from_value",
        (Messages("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),),
        ("conversations[].value",),
    ),
    Layout(
        "prompt",
        (Field("system", "system"), Field("user", "prompt"), Field("assistant", "response")),
        ("system", "response"),
    ),
    Layout(
        "instruction",
        (Field("system", "system"), Field("user", "instruction", ("input",)), Field("assistant", "output")),
        ("system", "input", "output"),
    ),
)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Paths of all values but nulls; elements of a list share the path of the list."""
    if isinstance(value, dict):
        return set().union(*[field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()])
    if isinstance(value, list):
        return set().union(*[field_paths(v, f"{path}[]") for v in value])
    return set() if value is None else {path}


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _text(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def canonical_turns(record: dict, layout: Layout) -> Turns:
    """Turns of a record; a missing role or text is empty, a missing field is no turn."""
    turns: Turns = []
    for source in layout.turns:
        if isinstance(source, Messages):
            names = dict(source.names)
            for message in record.get(source.path) or []:
                role = _text(message.get(source.role))
                turns.append((names.get(role, role), _text(message.get(source.text))))
        elif record.get(source.path) is not None:
            parts = [record.get(p) for p in (source.path, *source.more)]
            turns.append((source.role, "\n\n".join(_text(p) for p in parts if p is not None)))
    return turns


#: What could pass for a control string of this template or of a model's tokenizer:
#: an opening character, then one of these.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
_ESCAPABLE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash after the opening character of every control string."""
    return _ESCAPABLE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def render(turns: Turns, loss_roles: Sequence[str]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of the text that a model learns from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{quote(role, safe='')}|>\n", escape(text)
        if role in loss_roles:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "<|end|>\n"]
        at += len(head) + len(body) + 8
    return "".join(parts), spans


def parse(formatted: str) -> Turns:
    """The turns of a formatted conversation."""
    return [(unquote(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def turn_records(rows: DataFrame) -> DataFrame:
    """One ``messages`` record per conversation, from rows (conv_id, turn, role, text).

    Turns come in the order of ``turn``, nulls first; rows that repeat a turn
    all stay, ordered by role and text. A conversation is one value in the
    output, so its turns meet in one row.
    """
    message = F.struct(F.col("role"), F.col("text").alias("content"))
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text", message.alias("message"))))
    return rows.groupBy("conv_id").agg(
        F.to_json(F.struct(F.transform(turns, lambda t: t["message"]).alias("messages"))).alias("record")
    )


def format_chats(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format ``records`` (conv_id, record as JSON text).

    Returns conv_id, layout, formatted and loss_spans (start and end in code
    points of ``formatted``). A null record, one that is no JSON object, or
    one that no layout describes, keeps its row, with a null layout and an
    empty conversation. Other columns are ignored.
    """
    ship_package(records.sparkSession)
    by_fingerprint = {f: layout for layout in reversed(layouts) for f in layout.fingerprints()}
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, texts, masks = [], [], []
            for value in batch.column("record"):
                try:
                    record = json.loads(value.as_py() or "null")
                except ValueError:
                    record = None
                layout = by_fingerprint.get(fingerprint(field_paths(record))) if isinstance(record, dict) else None
                formatted, spans = render(canonical_turns(record, layout) if layout else [], loss_roles)
                names.append(layout and layout.name)
                texts.append(formatted)
                masks.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(names, pa.string()), pa.array(texts, pa.string()), pa.array(masks, pa.list_(span))],
                names=["conv_id", "layout", "formatted", "loss_spans"],
            )

    return records.select(F.col("conv_id").cast("long"), "record").mapInArrow(
        run, "conv_id long, layout string, formatted string, loss_spans array<struct<start:long,end:long>>"
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Add turns (role, text) and loss_text, the unescaped text under the mask, to formatted chats."""
    ship_package(chats.sparkSession)
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse(text)] for text in texts]
            masks = batch.column("loss_spans").to_pylist()
            learnt = ["".join(unescape(text[s["start"] : s["end"]]) for s in spans) for text, spans in zip(texts, masks)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(turns, pa.list_(turn)), pa.array(learnt, pa.string())],
                names=[*batch.schema.names, "turns", "loss_text"],
            )

    chats = chats.select("conv_id", "layout", "formatted", "loss_spans")
    return chats.mapInArrow(
        run,
        "conv_id long, layout string, formatted string, loss_spans array<struct<start:long,end:long>>, "
        "turns array<struct<role:string,text:string>>, loss_text string",
    )
