"""The demand forecast on made-up sales, and against a flat forecast on the shop's own."""

import math
from collections import defaultdict
from datetime import date, timedelta

from tidemark.plans import forecast

FIRST = date(2026, 3, 22)


def test_steady_sales_go_on(spark):
    rows = [(p, FIRST - timedelta(days=a), u) for a in range(1, 71) for p, u in ((1, 6), (2, 2))]
    rows += [(1, FIRST, 999), (None, FIRST - timedelta(days=1), 0), (3, None, 5), (4, FIRST, 7)]
    got = forecast.expected_units(spark.createDataFrame(rows, "product_id long, day date, units long"), FIRST).collect()
    assert len(got) == 14 and {r["day"] for r in got} == {FIRST + timedelta(days=i) for i in range(7)}
    assert all(math.isclose(r["expected_units"], {1: 6, 2: 2}[r["product_id"]]) for r in got)


def test_weekdays_and_levels():
    busy = {a: 20.0 if a % 7 == 1 else 10.0 for a in range(1, 200)}
    week = [units for _, units in forecast.daily_outlook(busy, FIRST, 7)]
    assert week.index(max(week)) == 6 and max(week) > 1.3 * min(week)
    risen = {a: 30.0 if a <= 14 else 10.0 for a in range(1, 200)}
    assert all(units > 20 for _, units in forecast.daily_outlook(risen, FIRST, 7))
    assert forecast.daily_outlook({}, FIRST, 1) == [(FIRST, 0.0)]


def test_no_sales(spark):
    assert forecast.expected_units(spark.createDataFrame([], "product_id long, day date, units long"), FIRST).count() == 0


def test_no_worse_than_a_flat_forecast(spark, sf001):
    sales, totals = defaultdict(int), defaultdict(int)
    for r in forecast.units_per_day(spark, sf001).collect():
        sales[r["product_id"], r["day"]] = r["units"]
        if r["day"] and FIRST - timedelta(days=28) <= r["day"] < FIRST:
            totals[r["product_id"]] += r["units"]
    got = forecast.demand_forecast(spark, sf001).collect()
    error = sum((r["expected_units"] - sales[r["product_id"], r["day"]]) ** 2 for r in got)
    flat = sum((totals[r["product_id"]] / 28 - sales[r["product_id"], r["day"]]) ** 2 for r in got)
    assert got and error <= flat
