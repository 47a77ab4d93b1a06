"""Interpolated rain against a plain search over all points and cells."""

import datetime
import math

import numpy as np

from pampaclima.plans import surface


def test_interpolation_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    january, june = datetime.date(2020, 1, 1), datetime.date(2020, 6, 1)
    places = [(round(float(a), 6), round(float(o), 6)) for a, o in rng.uniform([-35.2, -60.1], [-34.4, -59.2], (25, 2))]
    places += [(-34.85, -59.75), (-34.95, -179.97), (89.93, 10.0)]
    rows = [(d, *p, float(v)) for d in (january, june) for p, v in zip(places, rng.gamma(2, 40, len(places))) if d == january or p[1] < -59.6]
    got = {
        (r["fecha"], r["lat"], r["lon"]): (r["lluvia_mm"], r["distancia_km"])
        for r in surface.interpolate(spark.createDataFrame(rows, "fecha date, lat double, long double, valor double")).collect()
    }
    grid = [(i, j) for i in range(-360, -335) for j in [*range(-615, -580), *range(-1800, -1780), *range(1780, 1800)]]
    grid += [(i, j) for i in range(890, 900) for j in range(-1800, 1800)]
    want = {}
    for day in (january, june):
        lat, lon, value = (np.array(c) for c in zip(*[r[1:] for r in rows if r[0] == day]))
        for i, j in grid:
            a, o = round((i + 0.5) / 10, 2), round((j + 0.5) / 10, 2)
            h = np.sin(np.radians(lat - a) / 2) ** 2 + np.cos(np.radians(lat)) * math.cos(math.radians(a)) * np.sin(np.radians(lon - o) / 2) ** 2
            far = 2 * 6371 * np.arcsin(np.sqrt(h))
            near = np.flatnonzero(far <= 50)
            if not len(near):
                continue
            near = near[far[near] <= np.sort(far[near])[:8][-1]]
            least = near[np.argmin(far[near])]
            mean = value[least] if far[least] < 0.001 else np.average(value[near], weights=far[near] ** -2.0)
            want[day, a, o] = (mean, far[least])
    assert got.keys() == want.keys()
    assert np.allclose([got[k] for k in want], list(want.values()), rtol=1e-6, atol=1e-6)


def test_rows_of_one_place_count_as_one_point_with_their_mean(spark):
    schema = "fecha date, lat double, long double, valor double"
    day, other = datetime.date(2020, 1, 1), datetime.date(2020, 2, 1)
    rows = [(day, -30.0, -60.0, 10.0), (day, -30.0, -60.0, 40.0), (day, -30.2, -60.3, 5.0), (other, -30.0, -60.0, 7.0), (day, 0.0, -60.0, 1.0), (day, -0.0, -60.0, 3.0), (day, None, -60.0, 9.0), (day, -30.0, None, 9.0)]
    means = [(day, -30.0, -60.0, 25.0), (day, -30.2, -60.3, 5.0), (other, -30.0, -60.0, 7.0), (day, 0.0, -60.0, 2.0)]
    got, want = (sorted(map(tuple, surface.interpolate(spark.createDataFrame(r, schema)).collect())) for r in (rows, means))
    assert got == want
