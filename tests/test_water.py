"""Droughts, the soil's water balance and station checks against plain loops
over made-up series and stored inputs."""

import datetime
import math

import numpy as np
import pandas as pd

from pampaclima.plans import water

PLACE = "latitud double, longitud double, dpto string, loc string"


def test_droughts_end_at_null_and_missing_months(spark):
    # Made-up index values; month 8 has no row.
    spi = {1: -0.5, 2: -1.5, 3: -0.1, 4: None, 5: -1.0, 6: 0.0, 7: -2.0, 9: -0.9, 10: -0.8, 11: 1.0, 12: -1.2}
    rows = [(-30.0, -60.0, None, "L", datetime.date(2020, m, 1), v) for m, v in spi.items()]
    rows.append((-30.0, -60.0, None, "L", datetime.date(2021, 1, 1), -0.3))
    found = water.droughts_of(spark.createDataFrame(rows, f"{PLACE}, fecha date, spi double")).collect()
    got = sorted((str(r["inicio"]), str(r["fin"]), r["n_months"], r["spi_min"], round(r["magnitud"], 6)) for r in found)
    assert got == [
        ("2020-01-01", "2020-03-01", 3, -1.5, 2.1), ("2020-05-01", "2020-05-01", 1, -1.0, 1.0),
        ("2020-07-01", "2020-07-01", 1, -2.0, 2.0), ("2020-12-01", "2021-01-01", 2, -1.2, 1.5),
    ]


def balance(lat, months, capacity):
    means = {m: np.nanmean([t for d, _, t in months if d.month == m and t is not None] or [np.nan]) for m in range(1, 13)}
    heat = sum((t / 5) ** 1.514 for t in means.values() if t > 0)
    a = 0.000000675 * heat**3 - 0.0000771 * heat**2 + 0.01792 * heat + 0.49239
    level, out = capacity, {}
    for d, p, t in sorted(months):
        if p is None or any(math.isnan(v) for v in means.values()):
            out[d] = (None,) * 4
            continue
        t = means[d.month] if t is None else t
        days = (datetime.date(d.year + d.month // 12, d.month % 12 + 1, 1) - d).days
        j = d.replace(day=15).timetuple().tm_yday
        cosine = -math.tan(math.radians(lat)) * math.tan(0.409 * math.sin(2 * math.pi * j / 365 - 1.39))
        light = 24 / math.pi * math.acos(max(-1, min(1, cosine)))
        need = 16 * (10 * t / heat) ** a * light / 12 * days / 30 if t > 0 else 0
        free = level + p - need
        level = min(max(free, 0), capacity)
        out[d] = (need, level, max(free - capacity, 0), max(-free, 0))
    return out


def test_water_balance_equals_a_plain_loop(spark):
    rng = np.random.default_rng(2)
    dates = [datetime.date(y, m, 1) for y in (2019, 2020) for m in range(1, 13)]
    places = {(-34.5, "a"): 0, (-80.0, "b"): -25, (-20.0, "c"): 5}
    series = {
        k: [(d, None if rng.random() < 0.1 else float(rng.gamma(1, 60)), None if i == 3 else 12 + cold + 10 * math.cos(i / 2)) for i, d in enumerate(dates)]
        for k, cold in places.items()
    }
    series[-30.0, "no winter reading"] = [(d, 50.0, None if d.month == 7 else 15.0) for d in dates]
    rows = [(lat, -60.0, None, loc, *m) for (lat, loc), months in series.items() for m in months]
    got = water.water_balance_of(spark.createDataFrame(rows, f"{PLACE}, fecha date, p double, t2m double"), 80.0).collect()
    assert len(got) == len(rows)
    want = {k: balance(k[0], months, 80.0) for k, months in series.items()}
    for r in got:
        expected = want[r["latitud"], r["loc"]][r["fecha"]]
        for x, y in zip((r["etp_mm"], r["agua_mm"], r["exceso_mm"], r["deficit_mm"]), expected, strict=True):
            assert (x is None) == (y is None) and (x is None or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9))
