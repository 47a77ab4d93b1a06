"""The seasonal default year read from the delivered dates equals the one
read from the fused panel, on the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pampaclima.functions.columns import seasonal_year
from pampaclima.operators.seasons import latest_seasonal_year, seasonal_year_list_of
from pampaclima.plans.panel import rain_panel
from pampaclima.sources.tables import read_table


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_dates_of_deliveries_match_the_panel(spark, name):
    root = data_dir(name)
    panel = rain_panel(spark, root)
    rows = read_table(spark, root, "rain_points")
    from_panel = panel.select(F.max(seasonal_year("fecha"))).first()[0]
    assert spark.range(1).select(latest_seasonal_year(rows)).first()[0] == from_panel
    listed = {tuple(r) for r in seasonal_year_list_of(rows).collect()}
    assert listed == {tuple(r) for r in seasonal_year_list_of(panel).collect()}
