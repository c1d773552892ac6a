"""A plain-Python reading of the CSV export line rules, for tests only."""

from __future__ import annotations

import re
from collections import defaultdict

from touchline.schema import PLAYER_COLUMNS

BOM = "﻿"
INT_RE = re.compile(r"^[+-]?[0-9]+$")
DEC_RE = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def normalize(line: str) -> str:
    if line.startswith(BOM):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(text: str):
    """Fields of a line, or None when a quoted field never closes."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            j = text.find(",", i)
            tail = text[i:] if j < 0 else text[i:j]
            fields.append("".join(buf) + tail)
            i = n if j < 0 else j
        else:
            j = text.find(",", i)
            field = text[i:] if j < 0 else text[i:j]
            if '"' in field[:1]:
                return None
            fields.append(field)
            i = n if j < 0 else j
        if i >= n:
            return fields
        i += 1  # skip the comma
        if i == n:
            fields.append("")
            return fields


def snake(name: str) -> str:
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r" +", "_", s.strip()).lower()
    return "player_id" if s == "id" else s


TYPES = dict(PLAYER_COLUMNS)


def is_int(v: str, t: str) -> bool:
    if not INT_RE.match(v):
        return False
    bits = 31 if t == "int" else 63
    return -(2**bits) <= int(v) < 2**bits


def read(lines):
    """(typed rows, quarantine rows, per-file summary, drift rows) for an
    iterable of (file_name, line_number, line)."""
    files = defaultdict(list)
    for f, n, line in lines:
        files[f].append((n, line))
    typed, bad, summary, drift = [], [], {}, []
    for f, entries in files.items():
        entries.sort()
        header_raw = entries[0][1]
        header = normalize(header_raw)
        names = [h or "" for h in (split(header) or [])]
        cols = {}
        for pos, h in enumerate(names):
            cols.setdefault(snake(h), pos)
        counts = {"valid": 0, "bad": 0, "blank": 0, "header": 0}
        per_pos = defaultdict(list)
        for n, line in entries[1:]:
            text = normalize(line)
            if text == "":
                counts["blank"] += 1
                continue
            if text == header:
                counts["header"] += 1
                continue
            fields = split(text)
            if fields is None or len(fields) != len(names):
                counts["bad"] += 1
                bad.append((f, n, line, "field_count"))
                continue
            values = [v if v != "" else None for v in fields]
            for pos, v in enumerate(values):
                if v is not None:
                    per_pos[pos].append(v)
            ok = "player_id" in cols and values[cols["player_id"]] is not None
            for c, t in PLAYER_COLUMNS:
                if t in ("int", "bigint") and c in cols:
                    v = values[cols[c]]
                    if v is not None and not is_int(v, t):
                        ok = False
            if not ok:
                counts["bad"] += 1
                bad.append((f, n, line, "bad_integer"))
                continue
            counts["valid"] += 1
            row = []
            for c, t in PLAYER_COLUMNS:
                v = values[cols[c]] if c in cols else None
                row.append(int(v) if v is not None and t in ("int", "bigint") else v)
            typed.append(tuple(row))
        summary[f] = (header_raw.startswith(BOM), header_raw.endswith("\r"), len(names),
                      counts["valid"], counts["bad"], counts["blank"], counts["header"])
        for pos, h in enumerate(names):
            vals = per_pos[pos]
            if vals and all(is_int(v, "int") for v in vals):
                t = "int"
            elif vals and all(is_int(v, "bigint") for v in vals):
                t = "bigint"
            elif vals and all(DEC_RE.match(v) for v in vals):
                t = "double"
            else:
                t = "string"
            drift.append((f, pos + 1, h if h else f"_c{pos}", t))
    return typed, bad, summary, drift
