"""Export-folder ingest against a brute-force reading of the same folder.

The expected side rebuilds every file from its lines and parses it with
Python's csv module, independently of the Spark implementation.
"""

from __future__ import annotations

import csv
import io
import os

import duckdb
import pytest

from trafficscope.constants import MISSING_TOKENS
from trafficscope.functions.text import normalize_name
from trafficscope.plans import ingest_jobs as ij

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _tables(folder):
    con = duckdb.connect()
    files = con.execute(f"SELECT * FROM read_parquet('{folder}/export_files.parquet')").fetchdf()
    lines = con.execute(f"SELECT * FROM read_parquet('{folder}/export_lines.parquet')").fetchdf()
    return files, lines


def _unique(headers):
    out, seen = [], {}
    for i, h in enumerate(headers):
        base = normalize_name(h if h not in (None, "") else f"Unnamed: {i}")
        seen[base] = seen.get(base, 0) + 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return out


def _missing(v):
    return None if v is None or v in MISSING_TOKENS else v


def _cells(value):
    """Cells of a sheet row; a row may have none at all."""
    return list(value) if hasattr(value, "__len__") else []


def brute_force(folder):
    files, lines = _tables(folder)
    listed = files[(files.folder == "exports") & files.extension.isin(["xlsx", "xls", "csv"])]
    order = {"xlsx": 1, "xls": 2, "csv": 3}
    listed = sorted(listed.itertuples(), key=lambda r: (order[r.extension],
                                                        r.file_name.encode(), r.file_id))
    sources, errors, positions = [], [], []
    for pos, f in enumerate(listed, 1):
        positions.append((f.file_id, f.file_name, f.extension, pos))
        mine = lines[lines.file_id == f.file_id]
        if f.extension == "csv":
            text = mine[mine.cells.isna()].sort_values("line_no")
            if text.empty:
                errors.append((f.file_name, "empty"))
                continue
            parts = []
            for ln, t in zip(text.line_no, text.text):
                t = "" if not isinstance(t, str) else t
                t = t[:-1] if t.endswith("\r") else t
                if ln == 0 and t.startswith("﻿"):
                    t = t[1:]
                parts.append(t)
            recs = [r for r in csv.reader(io.StringIO("\n".join(parts)), strict=False)
                    if len(r) > 1 or r and r[0].strip(" \t")]
            header, data = recs[0], recs[1:]
            if any(len(r) > len(header) for r in data):
                errors.append((f.file_name, "surplus_field"))
                continue
            data = [[_missing(r[i]) if i < len(r) else None for i in range(len(header))]
                    for r in data]
            sources.append((f.file_id, None, f.file_name, header, data))
        elif f.extension == "xls" or not isinstance(f.sheet_names, (list, tuple)) and \
                not hasattr(f.sheet_names, "__len__"):
            errors.append((f.file_name, "unsupported_format" if f.extension == "xls"
                           else "unreadable_workbook"))
        else:
            for sheet in list(f.sheet_names):
                rows = mine[mine.sheet_name == sheet].sort_values("line_no")
                head = rows[rows.line_no == 0]
                header = _cells(head.cells.iloc[0]) if len(head) else []
                data = [(int(ln), [_missing(c[i]) if i < len(c) else None for i in range(len(header))])
                        for ln, c in zip(rows.line_no, map(_cells, rows.cells)) if ln >= 1]
                sources.append((f.file_id, sheet, f.file_name, header, data))
    return positions, sources, errors


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, brute_force(base)


def test_discover_sources(spark, folder):
    base, (positions, _, _) = folder
    got = sorted(tuple(r) for r in ij.discover_sources(spark, base).collect())
    assert got == sorted(positions)


def test_isolate_bad_sources(spark, folder):
    base, (_, _, errors) = folder
    got = sorted((r["file"], r["reason"]) for r in ij.isolate_bad_sources(spark, base).collect())
    assert got == sorted(errors)


def test_load_inventory(spark, folder):
    base, (_, sources, _) = folder
    expected = sorted((name, sheet or "N/A", len(data), len(header) + (2 if sheet else 1), "Loaded")
                      for _, sheet, name, header, data in sources)
    got = sorted(tuple(r) for r in ij.load_inventory(spark, base).collect())
    assert got == expected


def test_scan_csv(spark, folder):
    base, (_, sources, _) = folder
    expected = sorted((fid, rec, i + 1, header[i], row[i])
                      for fid, sheet, _, header, data in sources if sheet is None
                      for rec, row in enumerate(data, 1) for i in range(len(header)))
    got = sorted(tuple(r) for r in ij.scan_csv(spark, base).collect())
    assert got == expected


def test_scan_workbooks(spark, folder):
    base, (_, sources, _) = folder
    expected = sorted((fid, sheet, ln, i + 1, header[i], row[i])
                      for fid, sheet, _, header, data in sources if sheet is not None
                      for ln, row in data for i in range(len(header)))
    got = sorted(tuple(r) for r in ij.scan_workbooks(spark, base).collect())
    assert got == expected


def test_coerce_numeric(spark, folder):
    import re
    base, (_, sources, _) = folder
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    total = sum(len(data) for *_, data in sources)
    parse, nonnull = {}, {}
    for _, sheet, _, header, data in sources:
        cols = _unique(header)
        for c in cols:
            parse.setdefault(c, 0)
            nonnull.setdefault(c, 0)
        for row in data:
            values = row[1] if sheet is not None else row
            for c, v in zip(cols, values):
                parse.setdefault(c, 0)
                nonnull.setdefault(c, 0)
                if v is not None:
                    nonnull[c] += 1
                    if number.fullmatch(v.strip()):
                        parse[c] += 1
    expected = sorted((c, total, parse[c], parse[c] >= 0.25 * total
                       or (parse[c] > 0 and parse[c] == nonnull[c])) for c in parse)
    got = sorted(tuple(r) for r in ij.coerce_numeric(spark, base).collect())
    assert got == expected


def test_ingest_writes_typed_table_and_inventory(spark, folder, scratch_dir):
    base, (_, sources, errors) = folder
    inventory = ij.ingest_traffic_exports(spark, base, os.path.join(scratch_dir, "out"))
    rows = inventory.collect()
    assert sum(r["failed"] for r in rows) == len(errors)
    assert sum(not r["failed"] for r in rows) == len(sources)
    typed = spark.read.parquet(os.path.join(scratch_dir, "out", "traffic"))
    assert typed.count() == sum(len(d) for *_, d in sources)
    assert "source_file" in typed.columns and "source_sheet" in typed.columns
