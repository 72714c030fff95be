"""Titles of every subtotal are counted exactly, whatever the names hold, and are not multiplied by the subtotals."""

import datetime as dt
from itertools import product

from trafficscope.operators.metrics import dashboard_cube

# Made-up names that are easy to confuse.
COUNTRIES = [None, "", "null", ' "a"\n', "\\u0041", "A"]
CHANNELS = [None, "x,y", "é😀"]


def test_titles_of_all_subtotals(spark):
    rows = [(dt.date(2025, 1 + k % 3, 5), ("mobile", "desktop")[k % 2], COUNTRIES[k % 6], CHANNELS[k // 4 % 3],
             None if k % 7 == 0 else f"page {k % 11}", k, None, 1) for k in range(200)]
    df = spark.createDataFrame(rows, "day date, device_category string, country string, channel string, page_title string, "
                                     "active_users bigint, sessions bigint, event_count bigint")
    groups = {}
    for (day, *names, title, users, _, events), kept in product(rows, product((True, False), repeat=4)):
        values = [v if k else None for v, k in zip((day.replace(day=1), *names), kept)]
        group = groups.setdefault((*values, not kept[2], not kept[3]), [0, 0, 0, 0, set()])
        for i, value in enumerate((1, users, 0, events)):
            group[i] += value
        group[4] |= {title} - {None}
    cube = dashboard_cube(df)
    found = {tuple(r[:6]): tuple(r[6:]) for r in cube.collect()}
    assert found == {key: (*sums, len(titles)) for key, (*sums, titles) in groups.items()}
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Expand" in line and "page_title" in line]
    assert dashboard_cube(df.limit(0)).count() == 0
