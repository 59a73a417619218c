"""Plain-Python versions of the export and counting rules, for small test inputs."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict

import pyarrow.parquet as pq

from tallyloom.functions.text import NULL_MARKERS, WHITESPACE

YEAR = re.compile(r"survey_results_(\d{4})\.csv$")


def export_files(folder: str) -> dict[str, bytes]:
    """Each source_file's bytes: its lines in line_no order joined by line feeds."""
    table = pq.read_table(f"{folder}/survey_export_lines.parquet").to_pylist()
    lines = defaultdict(list)
    for row in table:
        lines[row["source_file"]].append((row["line_no"], row["line"]))
    return {name: b"\n".join(line for _, line in sorted(parts)) for name, parts in lines.items()}


def detect(data: bytes) -> str:
    for name in ("utf-8", "gbk"):
        try:
            data.decode(name)
            return name
        except UnicodeDecodeError:
            pass
    return "latin-1"


def decode(data: bytes, encoding: str) -> str:
    return data.decode("utf-8-sig" if encoding == "utf-8" else encoding)


def parsed_records(folder: str) -> list[tuple]:
    """(source_file, survey_year, record_no, header, value) for loadable files."""
    out = []
    for name, data in export_files(folder).items():
        m = YEAR.search(name)
        if not m or not 2012 <= int(m.group(1)) <= 2025:
            continue
        rows = list(csv.reader(io.StringIO(decode(data, detect(data)), newline="")))
        header, records = rows[0], rows[1:]
        for record_no, record in enumerate(records, start=1):
            for i, h in enumerate(header):
                value = record[i] if i < len(record) else None
                out.append((name, int(m.group(1)), record_no, h, None if value in NULL_MARKERS else value))
    return out


def inferred_types(records: list[tuple]) -> dict[tuple, str]:
    values = defaultdict(list)
    for _, year, _, header, value in records:
        values[(year, header)].append(value)
    out = {}
    for key, vals in values.items():
        present = [v for v in vals if v is not None]
        if not present:
            out[key] = "DOUBLE"
        elif all(re.fullmatch(r"[+-]?[0-9]+", v) for v in present):
            out[key] = "BIGINT"
        elif all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in present):
            out[key] = "DOUBLE"
        else:
            out[key] = "STRING"
    return out


def strip(s: str) -> str:
    return s.strip(WHITESPACE)


def summarize(rows: list[tuple], aliases: dict[str, dict[str, str]]) -> set[tuple]:
    """Summary rows from (dimension, year, have_raw, want_raw) answer rows."""
    base = defaultdict(int)
    counts = defaultdict(lambda: [0, 0])
    for dimension, year, have, want in rows:
        if not any(v is not None and strip(v) for v in (have, want)):
            continue
        base[(dimension, year)] += 1
        for side, raw in ((0, have), (1, want)):
            names = set()
            for token in (raw or "").split(";"):
                token = strip(token)
                if token:
                    names.add(aliases.get(dimension, {}).get(token, token))
            for name in names:
                counts[(dimension, year, name)][side] += 1
    return {(d, y, i, h, w, base[(d, y)]) for (d, y, i), (h, w) in counts.items()}
