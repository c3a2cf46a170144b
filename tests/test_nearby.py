"""Points near places, also across the date line and at the poles."""

from __future__ import annotations

import math
import random

from colscope.operators.nearby import count_nearby, located


def _metres(a, b):
    (la, lo), (pa, po) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((la - pa) / 2)**2 + math.cos(la) * math.cos(pa) * math.sin((lo - po) / 2)**2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_equals_all_distances(spark):
    rng = random.Random(3)
    places = [(i, *at) for i, at in enumerate([(40.7, -73.9), (0.0, 180.0), (0.0, -179.9995), (90.0, 12.0),
                                               (-89.999, 0.0), (40.7005, -73.9005), (10.0, 10.0)])]
    points = [(lat + rng.uniform(-0.004, 0.004), lon + rng.uniform(-0.004, 0.004)) for _, lat, lon in places[:6] * 40]
    points = [(a, (o + 180) % 360 - 180) for a, o in points if abs(a) <= 90] + [(90.0, -100.0)] * 5
    found = count_nearby(spark.createDataFrame(places, "id long, latitude double, longitude double"), ["id"],
                         spark.createDataFrame(points, "latitude double, longitude double"), 250)
    want = {i: sum(_metres((lat, lon), p) <= 250 for p in points) for i, lat, lon in places}
    assert {r.id: r.n for r in found.collect()} == want and want[6] == 0 < min(want[i] for i in range(4))


def test_only_places_on_the_globe_count(spark):
    rows = [(" 40.5 ", "-73.5"), ("91", "0"), ("0", "-180.5"), ("nan", "0"), (None, "0"), ("40.5d", "0"), ("", ""), ("4e1", "1")]
    kept = located(spark.createDataFrame(rows, "latitude string, longitude string")).collect()
    assert {tuple(r) for r in kept} == {(40.5, -73.5), (40.0, 1.0)}
