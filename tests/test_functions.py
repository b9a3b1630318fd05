"""Scalar rules: parsing, labels, distance, and the row predicates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from beatlens.functions import (
    day_part,
    descent_label,
    grid_cell,
    haversine_km,
    is_firearm,
    is_located,
    parse_decimal,
    parse_integer,
    parse_money,
    parse_report_date,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_report_dates(spark):
    got = one_column(
        spark,
        ["01/08/2020 12:00:00 AM", "12/31/2015 11:59:59 PM", "02/30/2015 12:00:00 AM", "1/8/2020 12:00:00 AM",
         "01/08/2020", "2015-03-01", "01/08/2020 12:00:00 am", None, "02/29/2016 01:30:00 PM",
         "01/08/2020 13:00:00 PM", "01/08/2020 00:00:00 AM", "01/08/2020 12:60:00 AM", "01/08/0000 12:00:00 AM"],
        parse_report_date,
    )
    assert got == [dt.date(2020, 1, 8), dt.date(2015, 12, 31), None, None, None, None, None, None,
                   dt.date(2016, 2, 29), None, None, None, None]


def test_integers(spark):
    got = one_column(spark, ["0830", "830", "07", "-1", "x", "12.7", "12:30", " 12", "99999999999", None], parse_integer)
    assert got == [830, 830, 7, -1, None, None, None, None, None, None]


def test_decimals(spark):
    got = one_column(spark, ["33.9180", "33.918", "-118.25", "0", "1e5", "abc", "", None], parse_decimal)
    assert got == [33.918, 33.918, -118.25, 0.0, None, None, None, None]


def test_money(spark):
    got = one_column(spark, ["$1,234,567.50", "-$500", "52100", "n/a", "1.2.3", None], parse_money)
    assert got == [1234567.5, 500.0, 52100.0, None, None, None]


def test_descent_labels(spark):
    assert one_column(spark, ["W", "X", "-", "w", None], descent_label) == ["White", "Unknown", "-", "w", None]


def test_day_parts(spark):
    values = [500, 1159, 1200, 1659, 1700, 2059, 0, 459, 2100, 2400, -1, None]
    expected = ["Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening",
                "Night", "Night", "Night", "Night", "Night", None]
    assert one_column(spark, values, day_part, "int") == expected


@pytest.mark.parametrize(
    "p, km",
    [
        ((34.0, -118.0, 34.0, -118.0), 0.0),
        ((34.0, -118.0, 35.0, -118.0), 111.194927),
        ((34.0, -118.0, 34.0, -117.0), 92.184406),
        ((0.0, 179.5, 0.0, -179.5), 111.194927),
        ((2.5, 0.0, -2.5, 180.0), 20015.086796),
    ],
)
def test_distance(spark, p, km):
    df = spark.createDataFrame([p], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d")).first()[0] == pytest.approx(km, abs=1e-6)


def test_distance_null_and_symmetry(spark):
    df = spark.createDataFrame([(None, -118.0, 34.0, -118.0), (33.1, -118.2, 34.4, -117.9)], "a double, b double, c double, d double")
    rows = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    assert rows[0].x is None and rows[0].y is None
    assert rows[1].x == pytest.approx(rows[1].y, rel=1e-12)


def test_predicates(spark):
    # A NULL code gives NULL, which a filter drops like False.
    assert one_column(spark, ["102", "1", "1000", "201", "0102", None], is_firearm) == [True, True, True, False, False, None]
    df = spark.createDataFrame(
        [(34.0, -118.0), (0.0, 0.0), (0.0, -118.0), (34.0, 0.0), (None, -118.0)], "lat double, lon double"
    )
    assert [r[0] for r in df.select(is_located()).collect()] == [True, False, False, False, False]


def test_grid_cells(spark):
    df = spark.createDataFrame([(33.91, -118.2272)], "lat double, lon double")
    assert tuple(df.select(grid_cell("lat"), grid_cell("lon")).first()) == (3391, -11823)


def test_text_with_a_final_line_break_does_not_parse(spark):
    from beatlens.functions.parsing import parse_decimal, parse_integer, parse_report_date

    texts = ("12\n", "33.5\n", "03/01/2015 12:00:00 AM\n")
    row = spark.createDataFrame([texts], "a string, b string, c string").select(parse_integer("a"), parse_decimal("b"), parse_report_date("c")).first()
    assert tuple(row) == (None, None, None)


def test_grid_cells_follow_the_written_decimal(spark):
    from beatlens.functions.geo import grid_cell

    values = [33.91, 33.91999999999, -118.2505, 99999999999.0, 1e30, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(grid_cell("v").alias("c")).collect()
    assert [r.c for r in rows] == [3391, 3391, -11826, None, None, None]
