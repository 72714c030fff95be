"""CSV record boundaries across blocks: tiny blocks must give the same records.

The lines are made up for the test: quoted fields with commas, doubled
quotes and line breaks that cross block boundaries, and blank lines.
"""

from __future__ import annotations

import csv
import io

import pytest

from trafficscope.sources.csv_records import csv_records

TEXT = [
    'title,users,note',
    'Home,10,plain',
    '"Two, parts",5,"He said ""hi"""',
    '"Spans',
    'three',
    'lines",7,x',
    '',
    'Last,1,"also',
    'split"',
    '"",0,',
    '  ',
    ' \t',
    'tail,2,"q ""x"" and',
    'more"',
    '"",end,',
    '5" pipe,3,""',
    '"abc"x,1,a"b',
    'stray " quote,2,"then',
    'a ""real"" one", 4"',
    'last,3,6"',
]


def _expected(lines):
    rows = [r for r in csv.reader(io.StringIO("\n".join(lines))) if len(r) > 1 or r and r[0].strip(" \t")]
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("block", [2, 3, 5, 1 << 20])
def test_records_do_not_depend_on_block_size(spark, block):
    lines = spark.createDataFrame([(7, i, t) for i, t in enumerate(TEXT)],
                                  "file_id long, line_no long, text string")
    got = sorted((r["rec_idx"], tuple(r["fields"])) for r in csv_records(lines, block).collect())
    assert [rec for _, rec in got] == _expected(TEXT)
    assert [i for i, _ in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("block", [2, 3, 1 << 20])
def test_unclosed_quote_marks_the_whole_file(spark, block):
    text = ["a,b", "1,2", '"x', 'y",3', '4,"open', "", "5,6", '7,""', "8,9"]
    lines = spark.createDataFrame([(n, i, t) for n in (7, 8) for i, t in enumerate(text[:4 if n == 8 else None])],
                                  "file_id long, line_no long, text string")
    closed = {(r["file_id"], r["closed"]) for r in csv_records(lines, block).collect()}
    assert closed == {(7, False), (8, True)}
