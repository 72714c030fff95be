"""Saved report views against reference SQL, and segment laws per view."""

from __future__ import annotations

import os
import re

import pytest

from trafficscope.plans import reference_sql as ref
from trafficscope.plans import saved_views as sv
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows


def _usable_ids(con):
    ids = []
    for view_id, search in con.execute("SELECT view_id, search FROM report_views").fetchall():
        try:
            re.compile(search or "")
            ids.append(view_id)
        except re.error:
            pass
    return ids


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["saved_view_overview", "saved_view_top_pages"])
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    con = duck_connection(base)
    template = {"saved_view_overview": ref.SAVED_VIEW_OVERVIEW_SQL_TEMPLATE,
                "saved_view_top_pages": ref.SAVED_VIEW_TOP_PAGES_SQL_TEMPLATE}[name]
    expected = duck_rows(con, ref.for_views(template, _usable_ids(con)))
    assert_same_rows(spark_rows(getattr(sv, name)(spark, base)), expected)


def test_bad_pattern_view_gives_no_rows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    con = duck_connection(base)
    bad = [v for (v,) in con.execute("SELECT view_id FROM report_views").fetchall()
           if v not in _usable_ids(con)]
    got = {r["view_id"] for r in sv.saved_view_overview(spark, base).collect()}
    assert bad and not (set(bad) & got)


def test_segments_per_view_follow_the_laws(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    rows = sv.saved_view_segments(spark, base).collect()
    con = duck_connection(base)
    cohort_pages = dict(con.execute(ref.for_views(ref._VIEW_ROWS, _usable_ids(con)) + """
        SELECT view_id, COUNT(DISTINCT page_title) FROM j
        WHERE contains(lower(page_title), lower(cohort_phrase)) GROUP BY view_id""").fetchall())
    segments = dict(con.execute("SELECT view_id, segments FROM report_views").fetchall())
    by_view = {}
    for r in rows:
        by_view.setdefault(r["view_id"], []).append(r)
    for view_id, pages in cohort_pages.items():
        if pages < 2:
            assert view_id not in by_view
            continue
        got = sorted(by_view[view_id], key=lambda r: r["segment_rank"])
        k = min(segments[view_id], 8, pages)
        assert [r["segment_rank"] for r in got] == list(range(1, k + 1))
        assert sum(r["pages"] for r in got) == pages
        users = [r["users"] for r in got]
        assert users == sorted(users, reverse=True)
