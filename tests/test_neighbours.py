"""Nearest stations, and how a station's rain compares with theirs."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest

from puddlecast.operators import neighbours as NB

POSITIONS = "station_id string, lat double, lon double"


def angle(a, b) -> float:
    """Great-circle distance by the haversine formula."""
    (lat1, lon1), (lat2, lon2) = [(math.radians(p[1]), math.radians(p[2])) for p in (a, b)]
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * math.asin(math.sqrt(min(1.0, h)))


def crowded() -> list[tuple]:
    """A dense town, a shared mast of nine gauges, lone islands, both poles and both sides of the date line."""
    rng = random.Random(3)
    spots = [(51 + rng.gauss(0, 0.01), rng.gauss(0, 0.01)) for _ in range(60)]
    spots += [(52.5, 1.25)] * 9 + [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(25)]
    spots += [(89.9, 10.0), (89.9, -170.0), (-89.5, 0.0), (10.0, 179.99), (10.0, -179.99), (10.01, 179.98), (0.0, -0.0), (-0.0, 0.0)]
    ids = rng.sample(range(100, 999), len(spots))
    return [(f"s{i}", *spot) for i, spot in zip(ids, spots)]


@pytest.mark.parametrize("stations", [crowded(), crowded()[:3], crowded()[:1], []], ids=["many", "three", "one", "none"])
def test_nearest_equals_comparing_all_pairs(spark, stations):
    got = {r.station_id: r.neighbours for r in NB.nearest(spark.createDataFrame(stations, POSITIONS)).collect()}
    assert set(got) == {s[0] for s in stations}
    for own in stations:
        order = sorted((s for s in stations if s is not own), key=lambda s: (round(angle(own, s), 12), s[0]))
        assert got[own[0]] == [s[0] for s in order[:5]]


def test_only_days_with_values_on_both_sides_are_compared(spark):
    day = lambda d: date(2025, 3, d)
    stations = spark.createDataFrame([("a", 50.0, 0.0), ("b", 50.1, 0.0), ("c", 50.2, 0.0), ("lost", 99.0, 0.0),
                                      ("empty", 50.0, 0.1), ("alone", -50.0, 0.0)], POSITIONS)
    history = spark.createDataFrame(
        [("a", day(1), 0.0), ("b", day(1), 2.0), ("c", day(1), 4.0),  # dry at a alone
         ("a", day(2), 5.0), ("b", day(2), 0.0), ("c", day(2), None),  # wet at a alone
         ("a", day(3), math.nan), ("b", day(3), 1.0), ("c", day(3), 1.0),
         ("a", day(4), 7.0), ("lost", day(4), 1.0), ("empty", day(4), None), ("alone", day(9), 3.0)],
        "station_id string, date date, rainfall_mm double")
    near = NB.nearest(NB.located(stations, history).checkpoint())
    got = {r.station_id: tuple(r)[1:] for r in NB.compare_neighbours(history, near).collect()}
    assert got["a"] == (["b", "c", "alone"], 2, 5.0, 3.0, 1, 1)
    assert got["alone"] == (["a", "b", "c"], 0, 0.0, 0.0, 0, 0)
    assert got["b"] == (["a", "c", "alone"], 3, 3.0, 2.0 + 5.0 + 1.0, 1, 0) and set(got) == {"a", "b", "c", "alone"}
