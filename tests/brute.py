"""Plain-Python readings of delivered CSV lines, written independently of the
library, for comparison."""

from __future__ import annotations

import csv
import datetime as dt
import re

from starling.plans import crash_schema as cs

MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA", "#N/A",
           "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


def fields(line: str) -> list:
    if line.endswith("\r"):
        line = line[:-1]
    return next(csv.reader([line]))


def text(f):
    return None if f in MISSING else f


def number(f):
    t = text(f)
    if t is None:
        return None
    t = t.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


def whole(f):
    d = number(f)
    return int(d) if d is not None and d == int(d) and -2 ** 31 <= d < 2 ** 31 else None


def _make(y, mo, d, h=0, mi=0, s=0):
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None


def lenient_date(f):
    t = text(f)
    if t is None:
        return None
    t = t.strip(" ")
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])", t)
    if m:
        h = int(m.group(4))
        if 1 <= h <= 12:
            hour = h % 12 + (12 if m.group(7).upper() == "PM" else 0)
            v = _make(m.group(3), m.group(1), m.group(2), hour, m.group(5), m.group(6))
            if v:
                return v
    for pat, order in ((r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})", (3, 1, 2, 4, 5, 6)),
                       (r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", (1, 2, 3, 4, 5, 6)),
                       (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 1, 2)),
                       (r"(\d{4})-(\d{2})-(\d{2})", (1, 2, 3))):
        m = re.fullmatch(pat, t)
        if m:
            v = _make(*[m.group(i) for i in order])
            if v:
                return v
    return None


def raw_row(source_file, line_no, line):
    """The 26 raw values of a record line, or None for a wrong field count."""
    fs = fields(line)
    if len(fs) != 24:
        return None
    out = []
    for c, f in zip(cs.SOURCE_COLUMNS, fs):
        if c == "crash_date":
            out.append(lenient_date(f))
        elif c in cs.INJURY_COLUMNS:
            out.append(number(f))
        elif c in cs.INT_COLUMNS:
            out.append(whole(f))
        else:
            out.append(text(f))
    return tuple(out) + (source_file, line_no)


def distinct_records(rows):
    seen = {}
    for r in rows:
        if r["line_no"] != 1:
            seen.setdefault((r["source_file"], r["line_no"]), r["line"])
    return seen
