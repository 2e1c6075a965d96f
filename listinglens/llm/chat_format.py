"""Chat records of any known layout as one training text with a loss mask.

Records are JSON objects.  The sorted nested field paths of a record, but for
those that no mapping uses, are hashed to a fingerprint, which selects a
declarative mapping to canonical turns (role, text).  The template marks each turn; control strings inside
texts are escaped so that they can be told from marks and restored.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .tables import python_ready

USER, ASSISTANT, SYSTEM = "user", "assistant", "system"


@dataclass(frozen=True)
class Layout:
    """How records with these field paths become turns.

    ``turns`` names the list that holds one object per turn, with the role
    and text fields inside it.  Without it, ``fixed`` lists (role, field)
    pairs of the record itself; fields of one role are joined by a newline.
    """

    paths: tuple[str, ...]
    turns: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[tuple[str, str], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), "messages", "role", "content"),
    Layout(("turns[].role", "turns[].text"), "turns", "role", "text"),
    Layout(("conversations[].from", "conversations[].value"), "conversations", "from", "value",
           roles=(("human", USER), ("gpt", ASSISTANT))),
    Layout(("completion", "prompt"), fixed=((USER, "prompt"), (ASSISTANT, "completion"))),
    Layout(("prompt", "response"), fixed=((USER, "prompt"), (ASSISTANT, "response"))),
    Layout(("instruction", "output"), fixed=((USER, "instruction"), (ASSISTANT, "output"))),
    Layout(("input", "instruction", "output"), fixed=((USER, "instruction"), (USER, "input"), (ASSISTANT, "output"))),
)


def field_paths(value, path: str = "") -> set[str]:
    """Nested field paths of a JSON value; list items share the path of their list."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{path}.{k}" if path else k)}
    if isinstance(value, list) and any(isinstance(v, (dict, list)) for v in value):
        return {p for v in value for p in field_paths(v, f"{path}[]")}
    return {path}


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


class Mappings:
    """Layouts by their fingerprint."""

    def __init__(self, layouts: Iterable[Layout]):
        self.layouts = {fingerprint(layout.paths): layout for layout in layouts}
        self.used = {path for layout in self.layouts.values() for path in layout.paths}

    def key(self, record: dict) -> str:
        """Fingerprint of the record's used paths, or of all its paths if none is used."""
        paths = field_paths(record)
        return fingerprint(paths & self.used or paths)

    def turns(self, record: dict) -> list[tuple[str, str]] | None:
        """Canonical turns of a record; None if no mapping fits or a role or text isn't text."""
        layout = self.layouts.get(self.key(record))
        if layout is None:
            return None
        if layout.turns:
            found = [(turn.get(layout.role), turn.get(layout.text)) for turn in record[layout.turns] if isinstance(turn, dict)]
        else:
            found = [(role, record[name]) for role, name in layout.fixed]
        if not all(isinstance(part, str | None) for turn in found for part in turn):
            return None
        if layout.turns:
            roles = dict(layout.roles)
            return [(roles.get(role, role or ""), text or "") for role, text in found]
        return [(role, "\n".join(text for other, text in found if other == role and text)) for role in dict(found)]


OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings with which common chat templates steer a model.  All begin with < or [.
CONTROLS = (OPEN, CLOSE, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>",
            "[INST]", "[/INST]")
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")
_TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE) + "\n", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash behind the first character of every control string."""
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text, and the (start, end) code points that count for the loss: assistant texts."""
    parts, mask, place = [], [], 0
    for role, text in turns:
        head = f"{OPEN}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n"
        body = escape(text)
        if role == ASSISTANT:
            mask.append((place + len(head), place + len(head) + len(body)))
        parts += [head, body, CLOSE, "\n"]
        place += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), mask


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    return [(json.loads(f'"{unescape(role)}"'), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_records(records: DataFrame, id_col: str, record_col: str, layouts: Iterable[Layout] = LAYOUTS) -> DataFrame:
    """Format JSON chat records of the given ``layouts``, whatever other fields they have.

    Returns one row per record: the id, ``layout`` (fingerprint),
    ``formatted`` and ``loss_mask`` (array of start and end).  Null texts
    are empty ones.  Records that are null, not JSON, nested too deeply to read or of
    an unknown layout, and those with a role or text that isn't text, have a null ``formatted`` and an empty mask; the fingerprint shows which
    mapping is missing.  An empty table gives an empty result.
    """
    python_ready(records.sparkSession)
    kind, mappings = dict(records.dtypes)[id_col], Mappings(layouts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["record"]):
                layout = turns = None
                try:
                    record = json.loads(text) if text else None
                    if isinstance(record, dict):
                        layout, turns = mappings.key(record), mappings.turns(record)
                except (ValueError, RecursionError):
                    pass
                formatted, mask = format_turns(turns) if turns is not None else (None, [])
                rows.append((key, layout, formatted, [{"start": a, "end": b} for a, b in mask]))
            yield pd.DataFrame(rows, columns=["id", "layout", "formatted", "loss_mask"])

    schema = f"id {kind}, layout string, formatted string, loss_mask array<struct<start:long,end:long>>"
    return records.select(F.col(id_col).alias("id"), F.col(record_col).alias("record")).mapInPandas(run, schema) \
        .withColumnRenamed("id", id_col)


def turn_records(conversations: DataFrame) -> DataFrame:
    """One JSON record per conversation from a table with one row per turn.

    Rows are ordered by ``turn``, then role and text; repeated rows are
    turns of their own.  A record is one training text, so the turns of one
    conversation come together by nature; nothing else does.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return conversations.groupBy("conv_id").agg(F.to_json(F.struct(ordered.alias("turns"))).alias("record"))


def format_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Check values read back from formatted texts.

    ``n_turns``; ``turns_sha256`` of role, newline, text, newline per turn;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss
    mask; ``formatted_chars``.
    """
    python_ready(formatted.sparkSession)
    kind = dict(formatted.dtypes)[id_col]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, mask in zip(batch["id"], batch["formatted"], batch["loss_mask"]):
                text = text or ""
                turns = read_back(text)
                learned = "".join(unescape(text[span["start"]:span["end"]]) for span in mask)
                rows.append((key, len(turns), _sha256("".join(f"{role}\n{body}\n" for role, body in turns)),
                             len(learned), _sha256(learned), len(text)))
            yield pd.DataFrame(rows, columns=["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(F.col(id_col).alias("id"), "formatted", "loss_mask").mapInPandas(run, schema) \
        .withColumnRenamed("id", id_col)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
