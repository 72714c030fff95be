"""Conformed traffic against a plain reading of the same folder, sheet dates and both date systems included."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from tests.test_ingest import _missing, _unique, brute_force
from trafficscope.plans import ingest_jobs as ij
from trafficscope.sources.exports import read_exports, stored_sources
from trafficscope.sources.workbooks import read_workbook_cells

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DEVICES = ("desktop", "mobile", "tablet", "smart tv")


def number(value):
    return float(value) if isinstance(value, str) and NUMBER.fullmatch(value.strip()) else None


def read_day(value, numeric):
    if not isinstance(value, str):
        return value
    value = value.strip()
    if numeric:
        found = number(value)
        formats, value = ("%Y%m%d",), str(int(found)) if found is not None and found == int(found) else ""
    else:
        formats = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%m/%d/%Y", *(["%Y%m%d"] if re.fullmatch("[0-9]{8}", value) else []))
    if numeric and len(value) != 8:
        return None
    for form in formats:
        try:
            return dt.datetime.strptime(value, form).date()
        except ValueError:
            continue
    return None


def typed_sheets(folder):
    """Sheets of the workbook cells like those of `brute_force`; date cells are dates."""
    con = duckdb.connect()
    read = lambda name: con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchall()
    books = {file_id: (name, old) for file_id, name, old in read("workbook_files")}
    sheets = defaultdict(lambda: defaultdict(dict))
    for file_id, sheet, row, column, kind, value, form in read("workbook_cells"):
        if kind == "error" or value is None:
            value = None
        elif kind == "number" and "y" in (form or "").lower():
            value = (dt.date(1904, 1, 1) if books[file_id][1] else dt.date(1899, 12, 30)) + dt.timedelta(int(float(value)))
        sheets[file_id, sheet][row][column] = value
    for (file_id, sheet), rows in sheets.items():
        width = max(c for row in rows.values() for c in row)
        cells = lambda row: [row.get(c) for c in range(1, width + 1)]
        yield (file_id, sheet, books[file_id][0], cells(rows.get(0, {})),
               [(no, [_missing(v) for v in cells(row)]) for no, row in rows.items() if no])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, brute_force(base)[1]


def test_sheets_are_known_by_their_header_cells(spark):
    # Made-up cells: sheets with gaps, a cell that comes twice, no header or no records.
    books = spark.createDataFrame([(1, "a.xlsx", False)], "file_id bigint, file_name string, date_1904 boolean")
    cells = [(1, "wide", 0, 1, "text", "Page", None), (1, "wide", 2, 3, "number", "45000", "yyyy"), (1, "wide", 2, 1, "error", "#N/A", None),
             (1, "wide", 5, 1, "text", "x", None), (1, "wide", 5, 1, "text", "x", None),
             (1, "no header", 1, 2, "text", "y", None), (1, "no records", 0, 2, "text", "Users", None)]
    parsed = read_workbook_cells(books, spark.createDataFrame(cells, (
        "file_id bigint, sheet_name string, row_no int, column_no int, cell_type string, value string, number_format string")))
    assert {r["sheet_name"]: (r["headers"], r["rows"]) for r in parsed.sources.collect()} == {
        "wide": (["Page", None, None], 2), "no header": ([None, None], 1), "no records": ([None, "Users"], 0)}
    assert {(r["sheet_key"], r["record_no"]): (r["fields"], r["days"]) for r in parsed.records.collect()} == {
        ("wide", 2): ([None, None, "45000"], [None, None, dt.date(2023, 3, 15)]), ("wide", 5): (["x"], [None]),
        ("no header", 1): ([None, "y"], [None, None])}
    # Finding the headers puts no rows together.
    plan = parsed.sources.select("names")._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [file_id" in plan and "row_no" not in "".join(re.findall(r"Aggregate \[[^]]*]", plan))


def test_tag_provenance(spark, folder):
    base, sources = folder
    rows = ij.tag_provenance(spark, base).collect()
    tags = Counter((r["file_id"], r["sheet_name"], r["record_no"]) for r in rows if r["column_name"] == "source_file")
    everything = [*sources, *typed_sheets(base)]
    expected = Counter((f, s, no) for f, s, _, _, data in everything for no, _ in (data if s else enumerate(data, 1)))
    assert tags == expected
    names = {f: name for f, _, name, _, _ in everything}
    widths = {(f, s): len({*_unique(header), "source_file", *(["source_sheet"] if s else [])}) for f, s, _, header, _ in everything}
    assert Counter((r["file_id"], r["sheet_name"]) for r in rows) == Counter(
        {(f, s): widths[f, s] * len(data) for f, s, _, _, data in everything if data})
    for r in rows:
        if r["column_name"] == "source_file":
            assert r["value"] == names[r["file_id"]]
        if r["column_name"] == "source_sheet" and r["sheet_name"]:
            assert r["value"] == r["sheet_name"]


def test_date_votes_read_the_shuffled_records_of_the_rows(spark, data_dir):
    # Without adaptive execution the plan tells before it runs which shuffles are shared.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = ij.ingested_traffic_conformed(spark, os.path.join(data_dir, "sf0.001"))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert re.search(r"ReusedExchange \[file_id#\w+, sheet_key#\w+, record_no#\w+, ", plan)
