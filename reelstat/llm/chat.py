"""Chat formatting: records of any known layout become marked, reversible text."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.sinks.scratch import Scratch

# Control strings of the template, and what stands for them inside texts and roles.
OPEN, NAMED, CLOSE = "### ", ":\n", "</turn>\n"
ESCAPES = {"\\": "\\-", "###": "\\h", "</turn>": "\\t", ":\n": "\\n"}
TO_ESCAPE = re.compile("|".join(map(re.escape, ESCAPES)))
TO_RESTORE = re.compile(r"\\[-htn]")
RESTORED = {v: k for k, v in ESCAPES.items()}


@dataclass(frozen=True)
class Layout:
    """How a record holds its turns.

    Either ``turns`` names a list of objects with fields ``role`` and
    ``text`` (an empty name: the record itself is one turn), or ``parts``
    lists (role, fields) pairs whose texts, joined by a blank line, are the
    turns.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        if self.parts:
            return {name for _, names in self.parts for name in names}
        return {f"{self.turns}[].{f}" if self.turns else f for f in (self.role, self.text)}

    def fits(self, record: dict) -> bool:
        """Whether the turns are a list of objects; a null list or turn counts as empty."""
        turns = record[self.turns] if self.turns else None
        return turns is None or isinstance(turns, list) and all(t is None or isinstance(t, dict) for t in turns)

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        if self.parts:
            for role, names in self.parts:
                yield role, "\n\n".join(_text(record[n]) for n in names if record[n] not in (None, ""))
            return
        for turn in (record[self.turns] or []) if self.turns else [record]:
            role = _text((turn or {}).get(self.role))
            yield self.roles.get(role, role), _text((turn or {}).get(self.text))


SHARED = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LAYOUTS = (
    Layout(role="role", text="text"),
    Layout("messages", "role", "content", roles=SHARED),
    Layout("conversations", "from", "value", roles=SHARED),
    Layout(parts=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(parts=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(parts=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout(parts=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(parts=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def _text(value: object) -> str:
    """The text of a field; content parts are joined by a blank line, other values stay JSON."""
    if isinstance(value, list):
        return "\n\n".join(_text(part["text"] if isinstance(part, dict) and "text" in part else part) for part in value)
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def field_paths(value: object, leaves: set[str] = frozenset(), at: str = "") -> Iterator[str]:
    """Paths of all leaf fields, such as ``messages[].role``; an empty list is a leaf, and so are ``leaves``."""
    if isinstance(value, dict) and at not in leaves:
        for name, inner in value.items():
            yield from field_paths(inner, leaves, f"{at}.{name}" if at else name)
    elif isinstance(value, list) and value and at not in leaves:
        for inner in value:
            yield from field_paths(inner, leaves, f"{at}[]")
    else:
        yield at


def schema_fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


class LayoutTable:
    """Layouts by the fingerprint of a record's known field paths.

    A layout fits if all its own paths are there; other fields don't count. Of
    several, lists of turns come first, as they hold whole conversations, then
    the layout that reads most fields.
    """

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS):
        self.layouts = sorted(layouts, key=lambda x: (not x.turns, -len(x.paths())))
        self.leaves = set().union(*(x.paths() for x in layouts))
        self.known = self.leaves | {x.turns for x in layouts}
        self.by_schema: dict[str, Layout | None] = {}

    def choose(self, found: set[str]) -> Layout | None:
        fitting = (x for x in self.layouts if x.paths() <= found)
        # A list without turns is an empty conversation, unless other known fields hold text.
        return next(fitting, None) or next((x for x in self.layouts if x.turns and found == {x.turns}), None)

    def turns(self, record: str | None) -> list[tuple[str, str]]:
        """Canonical (role, text) turns.

        An unknown layout, a malformed list of turns and text that is not JSON
        give one turn of role ``unknown`` with the raw record.
        """
        if record is None:
            return []
        try:
            value = json.loads(record)
        except (ValueError, RecursionError):
            return [("unknown", record)]
        found = set(field_paths(value, self.leaves)) & self.known
        schema = schema_fingerprint(found)
        if schema not in self.by_schema:
            self.by_schema[schema] = self.choose(found)
        layout = self.by_schema[schema]
        return list(layout.read(value)) if layout and layout.fits(value) else [("unknown", record)]


def escape(text: str) -> str:
    return TO_ESCAPE.sub(lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return TO_RESTORE.sub(lambda m: RESTORED[m[0]], text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and the code points between which an assistant's text lies (0, 0 for other roles)."""
    head = f"{OPEN}{escape(role)}{NAMED}"
    body = escape(text)
    loss = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
    # The line break keeps the closing mark apart from whatever the text ends in.
    return f"{head}{body}\n{CLOSE}", *loss


def parse_turn(formatted: str) -> tuple[str, str]:
    role, _, body = formatted[len(OPEN) :].partition(NAMED)
    return unescape(role), unescape(body[: -len(CLOSE) - 1])


def format_chats(records: DataFrame, order: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format JSON records of mixed layouts as marked turns.

    ``records`` has ``conv_id``, the column ``order`` and ``record`` (a JSON
    object). A record holds a whole conversation or one turn. Returns
    ``conv_id``, ``order`` (null first), ``part`` (place within the record),
    ``formatted``, ``loss_start`` and ``loss_end``. A conversation's training
    text is its parts in this order, end to end. A null record has no turns;
    null roles and texts are empty; repeated rows give repeated turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = LayoutTable(layouts)
        names = ["conv_id", order, "part", "formatted", "loss_start", "loss_end"]
        for batch in batches:
            source, rows = [], []
            for k, record in enumerate(batch["record"].to_pylist()):
                for part, turn in enumerate(table.turns(record)):
                    source.append(k)
                    rows.append((part, *format_turn(*turn)))
            part, formatted, start, end = zip(*rows) if rows else ((), (), (), ())
            at = pa.array(source, pa.int64())
            ints = [pa.array(x, pa.int32()) for x in (part, start, end)]
            columns = [batch["conv_id"].take(at), batch[order].take(at), ints[0], pa.array(formatted, pa.string()), *ints[1:]]
            yield pa.record_batch(columns, names)

    schema = f"conv_id long, `{order}` long, part int, formatted string, loss_start int, loss_end int"
    return records.select("conv_id", F.col(order).cast("long").alias(order), "record").mapInArrow(run, schema)


def digest_chats(formatted: DataFrame, order: str) -> DataFrame:
    """Read formatted turns back and digest each conversation's turns and loss text.

    Conversations stream through their task row by row, so their length is
    not bounded by memory. Turns of equal order follow their formatted text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            rows = [(c, n, t.hexdigest(), lc, lt.hexdigest(), fc) for c, n, t, lc, lt, fc in done]
            columns = zip(*rows) if rows else [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds)], names)

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        open_, done = None, []
        for batch in batches:
            for conv, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if open_ is None or open_[0] != conv:
                    done += [open_] if open_ else []
                    open_ = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = parse_turn(text)
                loss = unescape(text[start:end])
                open_[1] += 1
                open_[2].update(f"{role}\n{said}\n".encode())
                open_[3] += len(loss)
                open_[4].update(loss.encode())
                open_[5] += len(text)
            yield closed()
            done = []
        done = [open_] if open_ else []
        yield closed()

    sorted_ = formatted.repartition("conv_id").sortWithinPartitions("conv_id", order, "part", "formatted")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return sorted_.mapInArrow(run, schema)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format a table of turns (``conv_id``, ``turn``, ``role``, ``text``), write it, and digest what is read back."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    formatted = format_chats(conversations.select("conv_id", "turn", record.alias("record")), "turn")
    ordered = formatted.repartitionByRange("conv_id", "turn", "part").sortWithinPartitions("conv_id", "turn", "part", "formatted")
    return digest_chats(Scratch(conversations.sparkSession).save(ordered, "formatted-chats"), "turn")
