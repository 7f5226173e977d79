"""Fetching only the days that the stored history lacks."""

from __future__ import annotations

import json
from datetime import date

from puddlecast.plans import catalog
from puddlecast.sources import gauge_service as GS


def test_only_missing_days_are_requested_and_whole_days_added(spark, tmp_path):
    day = lambda d: date(2025, 1, d)
    item = lambda d, value, hour=5: {"dateTime": f"2025-01-{d:02}T{hour:02}:00:00Z", "value": value}
    # Made up for the test: the service's answers, by measure and first day of the chunk.
    answers = {
        ("a1", 1): [item(1, 9.0), item(2, 1.5), item(2, "0.5"), item(2, 0.5), item(3, 8.0), {"value": 4.0}, item(2, None)],
        ("a1", 3): [item(4, 1.0), item(3, None)], ("a2", 3): [item(4, 2.0)], ("a2", 1): [item(2, 3.0)],
        ("c1", 1): [item(1, 1.0)], ("c1", 3): [item(3, 1.0), {"dateTime": "2025-01-03 05:00", "value": 1.0}],
        ("d1", 1): [item(1, 1.0)], ("d2", 3): [item(3, 1.0)], ("d1", 3): [item(3, 1.0)],
    }
    listings = {"a": ["a1", "a2"], "b": ["b1"], "c": ["c1"], "d": ["d1", "d2"], "e": []}

    def fetch(url):
        if "/stations/" in url:
            station = url.split("/stations/")[1][0]
            return (200, json.dumps({"items": [{"@id": m} for m in listings[station]]})) if station in listings else (404, None)
        found = answers.get((url.split("/")[0], int(url.split("startdate=2025-01-")[1][:2])))
        return (503, None) if found is None else (200, json.dumps({"items": found}))

    measures = spark.createDataFrame([(m, "rainfall", 3600) for found in listings.values() for m in found],
                                     "measure_id string, parameter string, period_s int")
    stored = [("a", day(1), 7.0), ("a", day(3), None), *(("b", day(d), 0.0) for d in (1, 2, 3, 4)), ("gone", day(2), 5.0)]
    history = spark.createDataFrame(stored, "station_id string, date date, rainfall_mm double")
    stations = spark.createDataFrame([(s,) for s in "abcdef"], "station_id string")
    got = GS.catch_up(stations, measures, history, GS.over_http(fetch, tasks=2), f"{tmp_path}/out",
                      "2025-01-01", "2025-01-04", limit=49)
    rows = sorted((tuple(r) for r in got.history.collect()), key=str)
    # Day 1 of d lacks its second measure, c's second page has a malformed time, b lacks nothing.
    fetched = [("a", day(2), 5.5, True), ("a", day(4), 3.0, True), ("c", day(1), 1.0, True), ("d", day(3), 2.0, True)]
    assert rows == sorted([*((*r, False) for r in stored), *fetched], key=str)
    asked = {r.url for r in spark.read.parquet(f"{tmp_path}/out/pages").select("url").collect()}
    assert len(asked) == 10 and not any(url.startswith("b1") for url in asked)
    failed = sorted((r.station_id, r.reason, r.chunk_start) for r in got.fetch.failed.collect() if r.station_id != "f")
    assert failed == [("c", "malformed_time", day(3)), ("d", "http_status", day(1))]
    assert sorted(r.station_id for r in got.fetch.without_measures.collect()) == ["e", "f"]


def test_the_caught_up_history_keeps_stored_days_and_is_published(spark, sf001, tmp_path):
    got = catalog.catch_up_history(spark, sf001, root=f"{tmp_path}/run")
    stored = catalog.load_history(spark, sf001)
    assert got.where("not fetched").drop("fetched").exceptAll(stored).isEmpty()
    assert stored.exceptAll(got.where("not fetched").drop("fetched")).isEmpty()
    assert not got.where("fetched").isEmpty() and got.groupBy("station_id", "date").count().where("count > 1").isEmpty()
    assert (tmp_path / "run" / "history" / "manifest").exists()
