"""Data-quality reports, cards, insights and the CSV export against reference SQL."""

from __future__ import annotations

import os

import pytest

from trafficscope.plans import quality_reports as qr
from trafficscope.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

CASES = {
    "profile_columns": (qr.profile_columns, ref.PROFILE_COLUMNS_SQL),
    "repeated_row_report": (qr.repeated_row_report, ref.REPEATED_ROW_REPORT_SQL),
    "duplicate_exports": (qr.duplicate_exports, ref.DUPLICATE_EXPORTS_SQL),
    "title_variants": (qr.title_variants, ref.TITLE_VARIANTS_SQL),
    "kpi_cards": (qr.kpi_cards, ref.KPI_CARDS_SQL),
    "traffic_insights": (qr.traffic_insights, ref.TRAFFIC_INSIGHTS_SQL),
    "bounce_rate_scale": (qr.bounce_rate_scale, ref.BOUNCE_RATE_SCALE_SQL),
    "export_lag_report": (qr.export_lag_report, ref.EXPORT_LAG_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    base = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(job(spark, base)), duck_rows(duck_connection(base), sql))


@pytest.mark.parametrize("report", [qr.repeated_row_report, qr.duplicate_exports])
def test_only_hashes_of_rows_are_shuffled(spark, data_dir, report):
    plan = report(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("page_title" in line for line in shuffled)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_data_quality_report_and_written_files(spark, data_dir, folder, scratch_dir):
    base = os.path.join(data_dir, folder)
    out = os.path.join(scratch_dir, "dq")
    got = qr.data_quality_report(spark, base, out)
    assert_same_rows(spark_rows(got), duck_rows(duck_connection(base), ref.DATA_QUALITY_REPORT_SQL))
    roles = spark.read.option("header", True).csv(os.path.join(out, "roles")).collect()
    assert len(roles) == 13
    assert spark.read.option("header", True).csv(os.path.join(out, "profile")).count() == 17


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_round_trip(spark, data_dir, folder, scratch_dir):
    base = os.path.join(data_dir, folder)
    got = qr.export_filtered_rows(spark, base, os.path.join(scratch_dir, "export"))
    assert_same_rows(spark_rows(got), duck_rows(duck_connection(base), ref.EXPORT_FILTERED_ROWS_SQL))


def test_role_report_binds_canonical_columns(spark, data_dir):
    rows = {r["role"]: r for r in qr.role_report(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert rows["date"]["column_name"] == "traffic_date"
    assert rows["channel"]["column_name"] == "channel"
    assert rows["users"]["column_name"] == "active_users"
    assert rows["returning"]["column_name"] == "returning_users"
    assert [rows[r]["report_order"] for r in ("date", "page", "returning")] == [1, 2, 13]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sketches_within_bounds(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    con = duck_connection(base)
    exact_titles = con.execute(ref.TRAFFIC_KPIS_SQL).fetchall()[0][3]
    approx = qr.approx_distinct_titles(spark, base).first()["approx_titles"]
    assert abs(approx - exact_titles) <= 0.05 * exact_titles

    pages = dict(con.execute(ref.TRAFFIC_PRELUDE + """
        SELECT page_title, CAST(COALESCE(SUM(active_users), 0) AS BIGINT) FROM kept
        GROUP BY page_title""").fetchall())
    total = sum(pages.values())
    hits = {r["page_title"]: r["users_estimate"] for r in qr.approx_top_pages(spark, base).collect()}
    for title, users in pages.items():
        if users >= 0.02 * total:
            assert title in hits
        if users < 0.01 * total:
            assert title not in hits
    for title, est in hits.items():
        assert abs(est - pages[title]) <= 0.005 * total

    for r in qr.approx_profile_columns(spark, base).collect():
        exact = [x for x in con.execute(ref.PROFILE_COLUMNS_SQL).fetchall() if x[0] == r["column"]][0]
        assert r["missing_values"] == exact[3]
        assert abs(r["approx_unique"] - exact[5]) <= 0.05 * exact[5]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duration_quantiles_rank_error(spark, data_dir, folder):
    import numpy as np
    base = os.path.join(data_dir, folder)
    con = duck_connection(base)
    values = {}
    for device, v in con.execute(ref.TRAFFIC_PRELUDE + """
            SELECT device_, average_session_duration FROM kept""").fetchall():
        values.setdefault(device, [])
        if v is not None and v == v:
            values[device].append(v)
    for r in qr.approx_duration_quantiles(spark, base).collect():
        vals = np.sort(np.array(values[r["device"]]))
        assert r["value_count"] == len(vals)
        for q, key in ((0.5, "p50"), (0.9, "p90")):
            rank = np.searchsorted(vals, r[key], side="right") / len(vals)
            assert abs(rank - q) <= 0.01
