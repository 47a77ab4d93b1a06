"""What the jobs send through an exchange."""

import re

import pytest

from pampaclima.plans import analytics, panel, surface, water
from pampaclima.sources.tables import read_table


def exchanges(df):
    """The physical plan's exchanges, each with the columns it receives."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange (?:hash|range|single)\w*[^\n]*", plan)


def received(plan):
    """The columns that each exchange of a physical plan receives."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    if "AdaptiveSparkPlan" in plan.nodeName():
        children = [plan.initialPlan()]
    if plan.nodeName() == "Exchange":
        yield plan.child().output().toString()
    for child in children:
        yield from received(child)


def physical(df):
    return df._jdf.queryExecution().executedPlan()


def test_the_panel_is_exchanged_once(spark, sf001):
    found = exchanges(panel.rain_panel(spark, sf001))
    assert len(found) == 1 and "latitud" in found[0]


def test_only_values_that_the_measures_need_are_exchanged(spark, sf001):
    (rain,) = received(physical(panel.rain_panel(spark, sf001, ["p_gpcc_mm_mes"])))
    assert "precip_mm_mes" in rain and "precip_mm_dia" not in rain
    (first,) = received(physical(panel.rain_panel(spark, sf001, ["t2m"])))
    assert "t2m#" in first and "t2m_max" not in first


def test_map_points_are_exchanged_once_before_they_meet_cells(spark, sf001):
    plan = surface.rain_surface(spark, sf001)
    assert len(exchanges(plan)) == 3
    # Each of the two coordinates is repaired once.
    assert physical(plan).toString().count("RLIKE") == 2


def test_vegetation_joins_rain_in_the_order_of_localities(spark, sf001):
    plan = physical(analytics.ndvi_rain_correlation(spark, sf001)).toString()
    keys = re.search(r"Join \[[^\n]*", plan)[0]
    assert keys.index("latitud") < keys.index("fecha")


def test_observed_rain_is_not_exchanged_to_fill_gaps(spark, sf001):
    filled = physical(analytics.rain_gap_filling(spark, sf001)).toString()
    observed = filled[filled.index("Union"):].split("\n   :- ")[1].split("\n   +- ")[0]
    assert "observed" in observed and "Exchange" not in observed and "Window" not in filled


def test_the_water_balance_exchanges_months_once(spark):
    months = spark.sql("select date'2020-01-01' fecha, -30D latitud, -60D longitud, 'D' dpto, 'L' loc, 1D p, 9D t2m from range(3)")
    assert len(exchanges(water.water_balance_of(months))) == 1


def test_yearly_sums_stay_where_the_panel_is(spark, sf001):
    assert len(exchanges(analytics.annual_rain_trend(spark, sf001))) == 1


def test_the_audit_exchanges_deliveries_once(spark, sf001):
    assert sum("lat_text" in e for e in exchanges(panel.rain_delivery_audit(spark, sf001))) == 1


def test_map_points_are_ranked_by_block_before_they_are_exchanged(spark):
    points = spark.range(3).selectExpr("date'2020-01-01' as fecha", "-30.0 - id / 10 as lat", "-60.0 as long", "1.0 * id as valor")
    plan = surface.interpolate(points, tasks=5)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and len(re.findall(r"WindowGroupLimit[^\n]*Partial", plan)) == 1
