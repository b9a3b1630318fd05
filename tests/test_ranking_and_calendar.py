"""Rank ties, top-k cuts and calendar counts on hand-built rows."""

from __future__ import annotations

import datetime as dt

from beatlens.plans import calendar
from beatlens.sources.exports import typed_incidents
from tests.builders import raw_export, report


def dated(spark, counts_by_month: dict[tuple[int, int], int]):
    rows, n = [], 0
    for (y, m), c in counts_by_month.items():
        for _ in range(c):
            n += 1
            rows.append(report(str(n), f"{m:02d}/01/{y} 12:00:00 AM"))
    return typed_incidents({"hist": raw_export(spark, rows)})


def test_ranks_keep_ties(spark):
    counts = {(2015, 1): 5, (2015, 2): 4, (2015, 3): 3, (2015, 4): 3, (2015, 5): 1,
              (2016, 1): 2, (2016, 2): 2, (2016, 3): 2, (2016, 4): 1}
    got = [(r.year, r.month, r.month_rank) for r in calendar.top_months(dated(spark, counts)).collect()]
    assert got == [(2015, 1, 1), (2015, 2, 2), (2015, 3, 3), (2015, 4, 3), (2016, 1, 1), (2016, 2, 1), (2016, 3, 1)]


def test_sql_form_equals_dataframe_form(spark):
    incidents = dated(spark, {(2015, 1): 5, (2015, 2): 4, (2015, 3): 3, (2015, 4): 3})
    a = calendar.top_months(incidents, k=2).collect()
    b = calendar.top_months_sql(spark, incidents, k=2).collect()
    assert a == b and len(a) == 2


def test_null_dates_rank_alone(spark):
    rows = [report("1", None), report("2", "bad"), report("3", "01/05/2015 12:00:00 AM")]
    got = calendar.top_months(typed_incidents({"hist": raw_export(spark, rows)})).collect()
    assert [(r.year, r.month, r.crime_total, r.month_rank) for r in got] == [(None, None, 2, 1), (2015, 1, 1, 1)]


def test_daily_counts_fill_gaps(spark):
    rows = [report("1", "01/01/2015 12:00:00 AM"), report("2", "01/04/2015 12:00:00 AM"), report("3", None)]
    got = calendar.daily_counts_filled(typed_incidents({"hist": raw_export(spark, rows)})).collect()
    assert [(r.day, r.incident_count) for r in got] == [
        (dt.date(2015, 1, 1), 1), (dt.date(2015, 1, 2), 0), (dt.date(2015, 1, 3), 0), (dt.date(2015, 1, 4), 1)
    ]


def test_rolling_months_count_missing_months_as_zero(spark):
    rows = [report(str(i), "01/10/2015 12:00:00 AM", area="1") for i in range(3)]
    rows += [report("9", "03/10/2015 12:00:00 AM", area="1")]
    got = calendar.rolling_area_months(typed_incidents({"hist": raw_export(spark, rows)})).orderBy("month").collect()
    assert [(r.incident_count, r.prev_month_count, r.trailing_3m_mean) for r in got] == [(3, 0, 1.0), (1, 0, 4 / 3)]
