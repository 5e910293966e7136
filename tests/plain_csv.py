"""A plain-Python reading of export lines, used as a brute-force check."""

from __future__ import annotations

import re
from datetime import datetime

from coinframe.schema import EXPORT_SCHEMA
from coinframe.sources.export_lines import EXPORT_CELL_TYPES

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}")


def strip_marks(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(line: str):
    """RFC 4180 cells, or None when a quote is left open or misplaced."""
    cells, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, parts = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                parts.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    parts.append('"')
                    j = k + 2
                    continue
                j = k + 1
                break
            cells.append("".join(parts))
            i = j
            if i == n:
                return cells
            if line[i] != ",":
                return None
            i += 1
        else:
            k = line.find(",", i)
            cell = line[i:] if k < 0 else line[i:k]
            if '"' in cell:
                return None
            cells.append(cell if cell != "" else None)
            if k < 0:
                return cells
            i = k + 1


def parse(cell, type_name: str, special_words: bool = False):
    if cell is None or cell == "":
        return None
    if type_name in ("int", "bigint"):
        if not _INT.fullmatch(cell):
            return None
        value = int(cell)
        bits = 31 if type_name == "int" else 63
        return value if -(2**bits) <= value < 2**bits else None
    if type_name == "double":
        if _DEC.fullmatch(cell) or (special_words and cell in ("NaN", "Infinity", "-Infinity")):
            return float(cell)
        return None
    if type_name == "timestamp":
        if not _TS.fullmatch(cell):
            return None
        try:
            return datetime.strptime(cell.replace("T", " "), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    if type_name == "boolean":
        low = cell.lower()
        return True if low == "true" else False if low == "false" else None
    return cell


def read_lines(lines):
    """(scanned rows, quarantined rows) from (file_name, line_no, line) tuples."""
    unique = {(f, n): text for f, n, text in lines}
    headers = {}
    for (f, n), text in unique.items():
        if n == 1:
            cells = split(strip_marks(text))
            if cells is not None:
                headers[f] = cells
    scanned, quarantined = [], []
    for (f, n), text in sorted(unique.items()):
        if n <= 1:
            continue
        clean = strip_marks(text)
        if clean == "":
            continue
        header = headers.get(f, ())
        cells = split(clean)
        if cells is None or len(cells) != len(header):
            quarantined.append((f, n, "field_count", None, text))
            continue
        bound = dict(zip(reversed(header), reversed(cells)))
        for name, cell in zip(header, cells):
            bound.setdefault(name, cell)
        first = {}
        for name, cell in zip(header, cells):
            first.setdefault(name, cell)
        typed = [parse(first.get(field.name) or None, EXPORT_CELL_TYPES[field.name]) for field in EXPORT_SCHEMA.fields]
        scanned.append((f, n, *typed))
        for name, cell in zip(header, cells):
            kind = EXPORT_CELL_TYPES.get(name, "string")
            if cell not in (None, "") and parse(cell, kind) is None:
                quarantined.append((f, n, "bad_value", name, text))
                break
    return scanned, quarantined
