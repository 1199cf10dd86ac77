"""Chat records of many layouts as training texts with a loss mask.

A record's schema fingerprint is a hash of its nested field paths. It selects a
declarative mapping, which says where the turns of that layout stand; a new
layout needs a new mapping and no code.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

END = "</turn>"
_CONTROL = re.compile(r"\\|###|</turn>")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]+|\\.|<(?!/turn>))*)</turn>\n", re.S)
Turn = tuple[str, str]  # role and text


@dataclass(frozen=True)
class Mapping:
    """Where a layout keeps its turns: in a list of objects, or in fields of which each has a role."""

    turns: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        return {f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"} if self.turns else {name for name, _ in self.fields}

    def read(self, found: dict) -> list[Turn]:
        if self.turns:
            return [(self.roles.get(t[self.role], t[self.role]) or "", t[self.text] or "") for t in found[self.turns]]
        return [(role, found[name] or "") for name, role in self.fields]


def field_paths(value, at: str = "") -> set[str]:
    """Paths of all fields without fields of their own; the items of a list share one path."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


LAYOUTS = [
    Mapping(turns="messages", role="role", text="content"),
    Mapping(turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Mapping(fields=(("prompt", "user"), ("response", "assistant"))),
    Mapping(fields=(("system", "system"), ("prompt", "user"), ("response", "assistant"))),
    Mapping(fields=(("instruction", "user"), ("output", "assistant"))),
]


def canonical(text: str | None, layouts: list[Mapping]) -> list[Turn] | None:
    """The turns of a JSON record; None where it is NULL or its fingerprint belongs to no layout."""
    found = json.loads(text) if text else None
    known = {fingerprint(m.paths()): m for m in layouts}
    mapping = known.get(fingerprint(field_paths(found)))
    return mapping.read(found) if mapping else None


def _escaped(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def _plain(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and the spans of the assistant's texts in it, on which the loss is taken."""
    out, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"### {_escaped(role).replace(':', chr(92) + ':')}: ", _escaped(text)
        if role == "assistant":
            mask.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), mask


def parse_turns(text: str) -> list[Turn]:
    """The turns that a formatted text was made from."""
    return [(_plain(m[1]), _plain(m[2])) for m in _TURN.finditer(text)]


def formatted(record: Column, layouts: list[Mapping] = LAYOUTS) -> Column:
    """Struct of the formatted text of a JSON record and its loss spans; both NULL for an unknown layout."""

    @F.pandas_udf("text string, loss array<struct<start: int, end: int>>")
    def of(records: pd.Series) -> pd.DataFrame:
        found = [canonical(r, layouts) for r in records]
        rows = [(None, None) if t is None else format_turns(t) for t in found]
        return pd.DataFrame([(text, mask and [{"start": s, "end": e} for s, e in mask]) if mask is None or mask else (text, [])
                             for text, mask in rows], columns=["text", "loss"])

    return of(record)


def read_back(text: Column, loss: Column) -> Column:
    """Counts and digests of the turns and of the text under the loss mask, read from formatted texts."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def of(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, mask in zip(texts, masks):
            turns = parse_turns(text or "")
            learnt = "".join(_plain(text[m["start"]:m["end"]]) for m in (() if mask is None else mask))
            digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
            rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), digest(learnt), len(text or "")))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return of(text, loss)
