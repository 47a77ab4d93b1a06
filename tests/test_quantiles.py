"""Exact quantiles against numpy's linear interpolation: few and many distinct
values, heavy ties, extreme values, null group keys."""

import numpy as np
import pytest

from pampaclima.operators.stats import exact_quantiles


def test_matches_numpy(spark):
    rng = np.random.default_rng(3)
    rows = []
    groups = {"small": rng.normal(size=37), "ties": np.repeat([0.0, 1.0, 2.5], [900, 50, 51]),
              "big": rng.gamma(2.0, 10.0, size=3000).round(1),
              "distinct": rng.normal(size=5000),
              "extremes": np.concatenate([rng.normal(size=400), [-1e308, 1e308, 5e307]]),
              "single": np.array([4.5]), None: rng.normal(size=50)}
    for g, vals in groups.items():
        rows += [(g, float(v)) for v in vals]
    rows += [("big", None), ("big", float("nan")), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, ["g"], "x", probs).collect()}
    assert {g for g, _ in got} == set(groups)
    for g, vals in groups.items():
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9), (g, p)


def test_a_group_spreads_over_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(20001).selectExpr("'all' as g", "(id * 7919) % 20001 as x")
        got = {r["p"]: r["q"] for r in exact_quantiles(df, ["g"], "x", [0.0, 0.125, 0.33333, 0.5, 1.0]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == pytest.approx({0.0: 0.0, 0.125: 2500.0, 0.33333: 6666.6, 0.5: 10000.0, 1.0: 20000.0})
