"""Bring chat records of differing layouts into one template with a loss mask.

A record's layout is known by its fingerprint: a hash of the paths of its nested
fields. The fingerprint selects a declarative mapping that lists where the turns are, so
a new layout needs a mapping, not code. Common fields beside a layout, such as a system
prompt, add their turns to it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields of a layout -> its turns: (list of messages or "", role, fields of the text).
# A role starting with "." is read from that field.
LAYOUTS = {
    ("messages[].content", "messages[].role"): [("messages", ".role", ["content"])],
    ("conversations[].from", "conversations[].value"): [("conversations", ".from", ["value"])],
    ("content", "role"): [("", ".role", ["content"])],
    ("from", "value"): [("", ".from", ["value"])],
    ("message.author.role", "message.content"): [("", ".message.author.role", ["message.content"])],
    ("instruction", "output"): [("", "user", ["instruction", "input"]), ("", "assistant", ["output"])],
    ("prompt", "response"): [("", "user", ["prompt"]), ("", "assistant", ["response"])],
    ("completion", "prompt"): [("", "user", ["prompt"]), ("", "assistant", ["completion"])],
}
# Fields that may stand beside any layout, or alone, and add a turn before or after the others.
BEFORE = {"system": "system", "prompt": "user", "instruction": "user"}
AFTER = {"response": "assistant", "completion": "assistant", "output": "assistant"}
# Names that some layouts have for the roles.
ROLES = {"human": "user", "gpt": "assistant"}
CONTROL = re.compile(r"\\*</?turn")
TURN = re.compile(r"<turn ([^>]*)>\n(.*?)\n</turn>\n", re.S)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields below ``value``; null fields and empty lists have none.

    A text given as a list of parts counts as a text.
    """
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list):
        below = {p for item in value for p in field_paths(item, f"{path}[]")}
        return below | {path} if f"{path}[].text" in below else below
    return set() if value is None else {path}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def at_path(record: dict, path: str) -> str | None:
    value: object = record
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    if isinstance(value, list):
        value = "\n".join(p if isinstance(p, str) else str(p.get("text") or "") for p in value if isinstance(p, str | dict))
    return None if value is None else str(value)


class Mappings(dict):
    """Fingerprint of a record's fields -> its turns, as in ``LAYOUTS``; none for an unknown layout."""

    def __init__(self, layouts: dict[tuple[str, ...], list]):
        super().__init__()
        self.layouts = layouts
        # Fields that no layout uses, such as ids and scores, do not count.
        self.known = {path for paths in layouts for path in paths} | BEFORE.keys() | AFTER.keys()

    def of(self, fields: object) -> list | None:
        paths = field_paths(fields) & self.known
        name = fingerprint(paths)
        if name not in self:
            self[name] = self.chosen(paths)
        return self[name]

    def chosen(self, paths: set[str]) -> list | None:
        """The first layout whose fields are all there, with the turns that other fields add.

        Single messages may lack a text, and lists of messages texts or roles.
        """
        fits = [fields for fields in self.layouts if paths.issuperset(fields)]
        fits += [fields for fields in self.layouts if any("[]" in f or "role" in f for f in fields) and paths.intersection(fields)]
        used = fits[0] if fits else ()
        before, after = ([("", role, [name]) for name, role in extra.items() if name in paths - set(used)] for extra in (BEFORE, AFTER))
        return [*before, *(self.layouts[used] if fits else []), *after] or None


def canonical_turns(record: str | None, mappings: Mappings) -> list[tuple[str, str]] | None:
    """Turns ``(role, text)`` of a JSON record; none if its layout has no mapping.

    Messages always give a turn. Other fields give none where they are null, or where they stand
    beside messages that say the same.
    """
    try:
        fields = json.loads(record or "")
    except ValueError:
        return None
    mapping = mappings.of(fields)
    if mapping is None:
        return None
    turns, said = [], set()
    for items, role, texts in sorted(mapping, key=lambda turn: not turn[0]):
        found = []
        for item in fields[items] if items else [fields]:
            parts = [part for path in texts if (part := at_path(item, path)) is not None]
            name = at_path(item, role[1:]) or "" if role.startswith(".") else role
            text = "\n".join(filter(None, parts))
            if role.startswith(".") or (parts and text not in said):
                found.append((ROLES.get(name, name) if role == ".from" else name, text))
        said |= {text for _, text in found} if items else set()
        turns.append((mapping.index((items, role, texts)), found))
    return [turn for _, found in sorted(turns, key=lambda t: t[0]) for turn in found]


def escape(text: str) -> str:
    """Put one more backslash before every control string of the template."""
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[0].removeprefix("\\"), text)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The turns in the template, and the spans of it that the loss covers."""
    text, spans = "", []
    for role, said in turns:
        text += f"<turn {quote(role, safe=' ')}>\n"
        said = escape(said)
        if role == "assistant":
            spans.append({"start": len(text), "stop": len(text) + len(said)})
        text += f"{said}\n</turn>\n"
    return text, spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns back from formatted text."""
    return [(unquote(role), unescape(said)) for role, said in TURN.findall(text)]


def format_chats(records: DataFrame, layouts: dict[tuple[str, ...], list] = LAYOUTS) -> DataFrame:
    """Add ``formatted`` and ``loss`` to rows whose ``record`` is a chat record in JSON.

    ``loss`` has the character spans of what assistants say. Where a table has one row
    per turn, each row gives one piece, and a conversation's pieces in order are its text. Both are
    null where the record is null, is not JSON, or has a layout without mapping.
    """
    mappings = Mappings(layouts)

    @F.pandas_udf("formatted string, loss array<struct<start: int, stop: int>>")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [canonical_turns(record, mappings) for record in batch]
            rows = [(None, None) if t is None else formatted(t) for t in turns]
            yield pd.DataFrame(rows, columns=["formatted", "loss"])

    return records.withColumn("chat", convert("record")).select(
        *records.columns, F.col("chat.formatted").alias("formatted"), F.col("chat.loss").alias("loss")
    )


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def conversation_digests(pieces: DataFrame, order: list[str]) -> DataFrame:
    """Read formatted conversations back and digest their turns and their text under the loss.

    ``pieces`` has ``conv_id, formatted, loss``; a conversation's pieces are joined in
    ``order``. They stream through, so a conversation may be longer than memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> pa.RecordBatch:
            n, turns, loss_chars, loss, chars = state
            values = [current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            names = [field.split()[0] for field in DIGESTS.split(", ")]
            return pa.RecordBatch.from_pydict({k: [v] for k, v in zip(names, values, strict=True)})

        for batch in batches:
            for conv, text, loss in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != current:
                    if state is not None:
                        yield row()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text or ""):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                for span in loss or []:
                    said = unescape(text[span["start"] : span["stop"]])
                    state[2] += len(said)
                    state[3].update(said.encode("utf-8", "replace"))
                state[4] += len(text or "")
        if state is not None:
            yield row()

    return (
        pieces.repartition("conv_id").sortWithinPartitions("conv_id", *order)
        .select("conv_id", "formatted", "loss").mapInArrow(digest, DIGESTS)
    )
