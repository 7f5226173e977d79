"""What was known when: reports of past days and training rows, against plain replays.

The small tables are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from puddlecast.operators import known as K
from puddlecast.operators.scoring import LinearModel
from puddlecast.plans import catalog
from puddlecast.sources.tables import Tables

# Calls a week of more than 12 mm class 2, and of more than 5 mm class 1.
MODEL = LinearModel(("rain_7d",), (0, 1, 2), {(0, "intercept"): 0.0, (1, "intercept"): -5.0, (1, "rain_7d"): 1.0,
                                              (2, "intercept"): -17.0, (2, "rain_7d"): 2.0})
START = datetime(2025, 3, 1)


def replay(stored, totals, landed, known) -> dict:
    """(station, date) to value, from what ``known`` lets through, applied from the oldest to the newest."""
    history = {}
    for station, day, mm, at in sorted((r for r in stored if known(r[3])), key=lambda r: (r[3], r[2] is not None, r[2])):
        history[station, day] = mm
    for run, station, day, mm, at in sorted((t for t in totals if known(landed[t[0], t[1]])), key=lambda t: (t[4], t[0])):
        history[station, day] = mm
    return history


def features(history: dict, station: str, day: date | None = None) -> tuple | None:
    """The newest day (or ``day``) of a station with its sums over 1, 2, 3, 5 and 7 rows."""
    days = sorted(d for s, d in history if s == station and (day is None or d <= day))
    if not days:
        return None
    sums = []
    for n in (1, 2, 3, 5, 7):
        values = [history[station, d] for d in days[-n:] if history[station, d] is not None]
        sums.append(round(sum(values), 6) if values else None)
    return days[-1], *sums


def rounded(*names):
    return [F.round(n, 6).alias(n) for n in names]


@pytest.fixture(scope="module")
def case(spark):
    """Stored rows and refresh units that land late, out of order and with corrections."""
    r = random.Random(11)
    at = lambda: START + timedelta(hours=r.randint(0, 40 * 24))
    mm = lambda: r.choice([None, 0.0, 0.0, 0.5, 3.0, 8.0])
    stored = [(s, date(2025, 2, 20) + timedelta(days=r.randint(0, 20)), mm(), at()) for s in "ab" for _ in range(25)]
    pulls, totals = [], []
    for run in range(40):
        for station in r.sample("abc", r.randint(1, 3)):
            pulled = START + timedelta(days=run, hours=r.randint(0, 3))
            delays = [r.choice([0, 1, 30, 200]) for _ in range(2)]
            pulls += [(run, station, pulled + timedelta(hours=h)) for h in delays]
            first = pulled.date() - timedelta(days=r.randint(0, 9))
            totals += [(run, station, first + timedelta(days=k), mm(), pulled) for k in range(r.randint(1, 4))]
    landed = {}
    for run, station, time in pulls:
        landed[run, station] = max(time, landed.get((run, station), time))
    frame = lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
    return stored, totals, landed, (
        frame([(s, str(d), v, t) for s, d, v, t in stored] + [("a", "no day", 1.0, START)],
              "station_id string, date string, rainfall_mm double, written_at timestamp_ntz"),
        frame(totals, "run_id long, station_id string, date date, rainfall_mm double, pulled_at timestamp_ntz"),
        frame(pulls, "run_id long, station_id string, landed_at timestamp_ntz"))


def test_reports_equal_a_replay_of_every_day(case):
    stored, totals, landed, tables = case
    first, last = min(landed.values()).date(), max(landed.values()).date()
    final = replay(stored, totals, landed, lambda at: True)
    condition = lambda mm: None if mm is None else 2 if mm > 12 else 1 if mm > 5 else 0
    want = set()
    for n in range((last - first).days + 1):
        day = first + timedelta(days=n)
        history = replay(stored, totals, landed, lambda at: at.date() <= day)
        for station in "abc":
            if found := features(history, station):
                now = features(final, station, found[0])
                want.add((day, station, found[0], found[1], found[3], found[5], condition(found[5]), now[5],
                          condition(now[5]), condition(found[5]) != condition(now[5])))
    reports = K.published_conditions(K.known_spans(*tables, by_day=True), F.lit(first), F.lit(last), MODEL)
    got = reports.select("published_on", "station_id", "date", *rounded("rain_1d", "rain_3d", "rain_7d"), "prediction",
                         *rounded("final_rain_7d"), "final_prediction", "overturned").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(row.overturned for row in got)


def test_training_rows_hold_only_what_was_known(spark, case):
    stored, totals, landed, tables = case
    r = random.Random(2)
    made = [(k, r.choice("abcd"), START + timedelta(minutes=r.randint(-3000, 90_000)), 1) for k in range(200)]
    made += [(900, "a", stored[0][3], 0), (901, "a", datetime(2825, 1, 1), 2)]  # at the very moment; far in the future
    want = set()
    for obs, station, at, target in made:
        if found := features(replay(stored, totals, landed, lambda known: known <= at), station):
            want.add((obs, station, at, *found, target))
    spans = K.known_spans(*tables)
    last = spans.agg(F.to_date(F.max("known_from"))).first()[0]
    rows = spark.createDataFrame(made, "obs_id long, station_id string, observed_at timestamp_ntz, target int")
    got = K.features_as_known(spans, rows, F.lit(last)).select(
        "obs_id", "station_id", "observed_at", "known_date", *rounded(*K.FT.FEATURES), "target").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_queries_equal_replays_of_the_given_tables(spark, sf001):
    tables = Tables(spark, sf001)
    stored = [tuple(r) for r in K.with_parsed_date(tables.daily_history).where("date is not null").select(
        "station_id", "date", "rainfall_mm", "written_at").collect()]
    totals = [tuple(r) for r in catalog.unit_daily_totals(spark, sf001).collect()]
    landed = {(r[0], r[1]): r[2] for r in
              tables.gauge_pulls.groupBy("run_id", "station_id").agg(F.max("landed_at")).collect()}
    near = lambda a, b: a == b or None not in (a, b) and abs(a - b) < 1e-4
    reports = catalog.published_conditions(spark, sf001).collect()
    for day in sorted({r.published_on for r in reports})[::9]:
        history = replay(stored, totals, landed, lambda at: at.date() <= day)
        got = {r.station_id: r for r in reports if r.published_on == day}
        assert set(got) == {station for station, _ in history}
        for station, row in got.items():
            found = features(history, station)
            assert row.date == found[0] and near(row.rain_7d, found[5])
    for row in catalog.training_set_as_known(spark, sf001).collect()[::7]:
        found = features(replay(stored, totals, landed, lambda at: at <= row.observed_at), row.station_id)
        assert row.known_date == found[0] and near(row.rain_5d, found[4])
