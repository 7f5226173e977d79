"""Inputs that must be rejected, kept exactly or reported, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from puddlecast.functions import parse as P
from puddlecast.operators import diagnostics as DG
from puddlecast.operators import history as H
from puddlecast.operators import pulls as PL
from puddlecast.plans import catalog, jobs
from puddlecast.sources import gauge_service as GS
from puddlecast.sources import history_store as HS
from puddlecast.sources import responses as RS
from puddlecast.sources.tables import Tables
from puddlecast.streaming.refresh import RefreshStream


def test_times_with_a_line_feed_at_the_end_are_rejected(spark):
    row = spark.range(1).select(P.parse_instant(F.lit("2025-10-01T00:00:00Z\n")).alias("instant"),
                                P.parse_observed(F.lit("1/2/2025 3:04:05\n")).alias("observed"),
                                P.parse_instant(F.lit("2025-10-01T00:00:00Z")).alias("good")).first()
    assert row.instant is None and row.observed is None and row.good is not None


def test_an_export_keeps_spaces_in_station_ids(spark, tmp_path):
    rows = [(" a", date(2025, 1, 1), 1.5), ("b ", date(2025, 2, 1), None)]
    history = spark.createDataFrame(rows, "station_id string, date date, rainfall_mm double")
    HS.export_csv(history, f"{tmp_path}/export")
    assert sorted(map(tuple, HS.read_csv_export(spark, f"{tmp_path}/export").collect())) == rows


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    history = spark.range(200_000).select(F.col("id").cast("string").alias("station_id"),
                                          F.lit(date(2025, 1, 1)).alias("date"), F.rand(1).alias("rainfall_mm"))
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "256k")
    try:
        HS.export_csv(history, f"{tmp_path}/export")
    finally:
        spark.conf.set(name, before)
    files = list((tmp_path / "export").glob("exports/*/month=2025-01/part-*.csv"))
    assert len(files) > 1 and HS.read_csv_export(spark, f"{tmp_path}/export").count() == 200_000


def test_a_body_may_repeat_a_key(spark):
    body = '{"meta":{"a":1,"a":2},"items":[]}'
    row = RS.with_body_check(spark.createDataFrame([(200, body)], "http_status int, body string")).first()
    assert row.reason is None


def test_a_refresh_writes_what_it_changed_and_rejected(spark, sf001, tmp_path):
    tables = Tables(spark, sf001)
    run = catalog.newest_run(spark, sf001)
    store = HS.HistoryStore(spark, str(tmp_path))
    result = jobs.refresh(spark, catalog.load_history(spark, sf001), tables.gauge_pulls, tables.gauge_readings,
                          store, run)
    assert spark.read.parquet(f"{tmp_path}/reports/changes-{result.version}").count() == result.changes.count() > 0
    rejected = catalog.rejected_pulls(spark, sf001).join(
        tables.gauge_pulls.where(F.col("run_id") == run).select("pull_id"), "pull_id", "left_semi")
    assert result.rejected.count() == rejected.count()


def test_a_refresh_counts_what_it_handles_while_writing(spark, sf001, tmp_path):
    t, store = Tables(spark, sf001), HS.HistoryStore(spark, str(tmp_path))
    done = jobs.refresh(spark, catalog.load_history(spark, sf001), t.gauge_pulls, t.gauge_readings, store)
    stages = catalog.stage_counts(spark, sf001).agg(F.sum("readings"), F.sum("pulls") - F.sum("accepted_pulls")).first()
    changes = done.changes.agg(F.sum("added"), F.sum("updated")).first()
    assert done.handled == {"readings": stages[0], "written_rows": done.merged.count(), "added": changes[0],
                            "updated": changes[1], "rejected_pulls": done.rejected.count()}
    assert done.handled["rejected_pulls"] >= stages[1]
    nothing = jobs.refresh(spark, done.merged, t.gauge_pulls.limit(0), t.gauge_readings.limit(0), store)
    assert nothing.handled == dict.fromkeys(done.handled, 0) | {"written_rows": done.merged.count()}


def test_responses_are_written_as_readings_and_quarantine(spark, tmp_path):
    bodies = [(200, '{"items": [{"measure": "m", "dateTime": "t", "value": " 1.5 "}, {"value": [1, 2]}]}'),
              (200, '{"items": []}'), (200, '{"items": 3}'), (200, '{"items": ['), (200, "[1]"), (200, "{}"),
              (200, None), (503, '{"items": []}')]
    responses = spark.createDataFrame(
        [(i, i, "s", "readings", "u", None, status, body) for i, (status, body) in enumerate(bodies)],
        "response_id long, pull_id long, station_id string, kind string, url string, fetched_at timestamp_ntz, "
        "http_status int, body string")
    RS.write_parsed(RS.readings_items(responses), f"{tmp_path}/landed")
    items = spark.read.parquet(f"{tmp_path}/landed/items")
    assert {(r.response_id, r.measure_id, r.date_time, r.value_mm) for r in items.collect()} == {
        (0, "m", "t", 1.5), (0, None, None, None)}
    assert items.count() == 2
    quarantine = spark.read.parquet(f"{tmp_path}/landed/quarantine").collect()
    assert {r.response_id: r.reason for r in quarantine} == {
        2: "items_not_array", 3: "unparseable", 4: "not_object", 5: "no_items", 6: "no_body", 7: "http_status"}


@pytest.mark.parametrize("seconds", [300, 30_000])
def test_late_landings_count_every_overtaking_pull(spark, seconds):
    start = datetime(2025, 1, 1)
    random_ = random.Random(5)
    rows = [(i, f"m{i % 2}", start + timedelta(seconds=random_.randrange(seconds)),
             start + timedelta(seconds=random_.randrange(seconds))) for i in range(200)]
    pulls = spark.createDataFrame(rows, "pull_id long, measure_id string, pulled_at timestamp_ntz, "
                                        "landed_at timestamp_ntz")
    want = {p[0]: n for p in rows if (n := sum(q[1] == p[1] and q[2] > p[2] and q[3] < p[3] for q in rows))}
    assert {r.pull_id: r.overtaken_by for r in DG.late_landings(pulls).collect()} == want


def test_late_landings_sort_pulls_only_within_an_hour(spark):
    pulls = spark.range(9).selectExpr("id pull_id", "'m' measure_id", "timestamp_ntz'2024-01-01' pulled_at",
                                      "timestamp_ntz'2024-01-02' landed_at")
    plan = DG.late_landings(pulls)._jdf.queryExecution().analyzed().toString()
    sorts = re.findall(r"windowspecdefinition\(([^()]*landed#[^()]*), specifiedwindowframe", plan)
    assert sorts and all("hour#" in columns for columns in sorts)


def test_late_landings_send_no_pulls_through_the_driver(spark, tmp_path):
    # Small as a file, so that Spark would take the table for one to broadcast.
    spark.range(2000).selectExpr("id pull_id", "'m' measure_id", "timestamp_ntz'2024-01-01' pulled_at",
                                 "timestamp_ntz'2024-01-02' landed_at").write.parquet(f"{tmp_path}/pulls")
    plan = DG.late_landings(spark.read.parquet(f"{tmp_path}/pulls"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_compacted_run_index_is_several_files_of_run_ranges(spark, tmp_path, monkeypatch):
    requests = spark.createDataFrame([], "pull_id long, run_id long, station_id string")
    stream = RefreshStream(spark, str(tmp_path), requests, spark.range(0), compact_every=1)
    monkeypatch.setattr(stream, "_run_index", lambda upto: spark.range(1000).selectExpr("id run_id", "0 batch_id"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # a thousand rows would fit one file
    try:
        stream._compact_run_index(0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    files = (spark.read.parquet(f"{tmp_path}/state/run_index/upto=0").groupBy(F.input_file_name())
             .agg(F.min("run_id").alias("low"), F.max("run_id").alias("high"), F.count("*").alias("n")).collect())
    assert len(files) > 1 and sum(f.n for f in files) == 1000
    assert all(f.high - f.low + 1 == f.n for f in files)


def test_repeated_items_of_a_pull_are_counted(spark):
    rows = [(1, "a", "t", "0"), (1, "a", "t", "0"), (1, "a", "t", None), (1, "b", "t", "1"), (2, "a", "t", "0"),
            (2, "c", None, "1"), (2, "c", None, "1")]
    readings = spark.createDataFrame(rows, "pull_id long, reading_uri string, date_time string, value string")
    assert sorted(map(tuple, DG.duplicate_readings(readings).collect())) == [(1, 1, 2, 1), (2, 1, 1, 0)]


def test_repeated_items_are_compared_by_as_many_tasks_as_the_readings_need(spark, monkeypatch):
    monkeypatch.setattr(DG, "READINGS_PER_TASK", 10)
    readings = spark.range(400).selectExpr("id % 200 pull_id", "'a' reading_uri", "'t' date_time", "string(id) value")
    found = DG.duplicate_readings(readings)
    assert found.rdd.getNumPartitions() == 41
    assert found.where("repeated_items = 1 and extra_rows = 1 and conflicting = 1").count() == 200


def test_station_readings_are_joined_without_sorting_them(spark):
    readings = spark.range(3).selectExpr("id % 2 pull_id", "'m' measure_id", "'2025-01-01T00:00:00Z' date_time", "'1' value")
    checks = spark.range(2).selectExpr("id pull_id", "7L run_id", "'s' station_id", "id = 0 accepted")
    joined = DG.station_readings(None, readings, checks)
    assert "Sort" not in joined._jdf.queryExecution().executedPlan().toString()
    assert [(r.run_id, r.station_id, r.value) for r in joined.collect()] == [(7, "s", 1.0)] * 2


def test_readings_are_fetched_from_listing_to_items_over_several_tasks(spark, tmp_path):
    # The service's answers are made up for the test.
    def fetch(url):
        if "/stations/" in url:
            known = {"a": '{"items": [{"@id": "m"}, {"@id": "m"}, {"@id": "level"}]}', "b": '{"items": []}'}
            return (200, known[url.split("/stations/")[1][0]]) if "/c/" not in url else (None, None)
        if "startdate=2025-01-03" in url:
            return 503, None
        if "startdate=2025-01-04" in url:
            return 200, '{"items": [' + ",".join(["{}"] * 97) + "]}"
        return 200, '{"items": [{"dateTime": "t", "value": 1}, {"value": "x"}]}'

    stations = spark.createDataFrame([("a",), ("b",), ("c",)], "station_id string")
    measures = spark.createDataFrame([("m", "rainfall", 900), ("level", "level", 900)],
                                     "measure_id string, parameter string, period_s int")
    assert GS.backfill_chunks(measures, "2025-02-01", "2025-01-01").count() == 0
    got = GS.fetch_readings(stations, measures, GS.over_http(fetch, tasks=4), f"{tmp_path}/out",
                            "2025-01-01", "2025-01-10", limit=97)
    rows = [tuple(r) for r in got.readings.collect()]
    days = [date(2025, 1, d) for d in (1, 2, 5, 6, 7, 8, 9, 10)]
    assert sorted(rows, key=str) == sorted([("a", "m", d, *v) for d in days for v in (("t", 1.0), (None, None))], key=str)
    assert sorted(r.reason for r in got.failed.collect()) == ["cut_at_limit", "http_status", "no_answer"]
    assert sorted(r.station_id for r in got.without_measures.collect()) == ["b", "c"]
    pages = GS.over_http(fetch, tasks=4)(spark.range(40).select(F.concat(F.lit("m"), "id").alias("url")))
    assert pages.select(F.spark_partition_id()).distinct().count() > 1


def test_a_measure_too_frequent_for_its_limit_fails_alone(spark, tmp_path):
    measures = spark.createDataFrame([("m", "rainfall", 900), ("fast", "rainfall", 1)],
                                     "measure_id string, parameter string, period_s int")
    listing = '{"items": [{"@id": "m"}, {"@id": "fast"}]}'
    fetch = lambda url: (200, listing if "stations" in url else '{"items": [{"dateTime": "t", "value": 1}]}')
    got = GS.fetch_readings(spark.createDataFrame([("a",)], "station_id string"), measures, GS.over_http(fetch, tasks=2),
                            f"{tmp_path}/out", "2025-01-01", "2025-01-01", limit=97)
    assert [r.measure_id for r in got.readings.collect()] == ["m"]
    assert [(r.station_id, r.reason, r.http_status) for r in got.failed.collect()] == [("a", "day_over_limit", None)]


def test_the_refresh_log_follows_request_order(spark):
    day, nan = date(2025, 1, 1), float("nan")
    stored = spark.createDataFrame([("s", day, 1.0), ("n", day, None)], "station_id string, date date, rainfall_mm double")
    totals = spark.createDataFrame(
        [(2, "s", day, 1.0, 20), (1, "s", day, 2.0, 30), (3, "s", date(2025, 1, 2), nan, 20),
         (4, "s", date(2025, 1, 2), nan, 20), (1, "n", day, 0.0, 1)],
        "run_id long, station_id string, date date, rainfall_mm double, pulled_at long")
    checks = spark.createDataFrame(
        [(2, "s", 20, True), (1, "s", 30, True), (3, "s", 20, True), (4, "s", 20, True), (1, "n", 1, True),
         (5, "s", 40, False), (5, "s", 41, True)], "run_id long, station_id string, pulled_at long, accepted boolean")
    assert sorted(map(tuple, H.refresh_log(stored, totals, checks).collect())) == [
        (1, "n", 1, 1, 0, 0, 1, 1), (1, "s", 30, 1, 0, 0, 1, 1), (2, "s", 20, 1, 0, 0, 1, 0),
        (3, "s", 20, 1, 0, 1, 0, 0), (4, "s", 20, 1, 0, 0, 1, 0), (5, "s", 41, 2, 1, 0, 0, 0)]


def test_a_good_pull_of_a_failed_unit_is_not_counted_as_rejected(spark):
    pulls = spark.createDataFrame(
        [(1, 7, "s", "latest", 1, None, None, date(2025, 1, 2), 10, 200, 9), (2, 7, "s", "latest", 1, None, None, date(2025, 1, 2), 11, 503, 9)],
        "pull_id long, run_id long, station_id string, mode string, days int, start_date string, end_date string, "
        "as_of date, pulled_at long, http_status int, item_limit int")
    readings = spark.createDataFrame([], "pull_id long, measure_id string, date_time string, value string")
    checks = PL.pull_checks(pulls, PL.pull_day_stats(readings))
    assert [r.reason for r in checks.orderBy("pull_id").collect()] == ["unit", "status"]
    none = spark.createDataFrame([], "run_id long, station_id string, date date, rainfall_mm double, pulled_at long")
    assert [tuple(r) for r in H.refresh_log(none.select("station_id", "date", "rainfall_mm"), none, checks).collect()] == [
        (7, "s", 11, 2, 1, 0, 0, 0)]


def test_logged_additions_account_for_every_new_history_row(spark, sf001):
    added = catalog.refresh_run_log(spark, sf001).agg(F.sum("added")).first()[0]
    assert added == catalog.replay_all_runs(spark, sf001).count() - catalog.load_history(spark, sf001).count()


def test_days_to_pull_again_form_unbroken_ranges(spark):
    def day(d):
        return date(2025, 1, d)

    checks = spark.createDataFrame(
        [(1, "s", 10, "truncated", day(1), day(4)), (2, "s", 20, "bad_time", day(4), day(9)),
         (3, "s", 30, None, day(1), day(9)), (4, "s", 10, "bad_mode", None, None), (5, "t", 10, "truncated", day(1), day(2))],
        "pull_id long, station_id string, pulled_at long, reason string, window_start date, window_end date")
    ranges = spark.createDataFrame([("s", day(2), day(5)), ("s", day(3), day(8)), ("s", None, None), ("t", None, None)],
                                   "station_id string, earliest date, latest date")
    totals = spark.createDataFrame([("s", day(3), 10), ("s", day(6), 21), ("s", day(7), 20)],
                                   "station_id string, date date, pulled_at long")
    assert sorted(map(tuple, DG.repull_ranges(checks, ranges, totals).collect())) == [
        ("s", day(2), day(5), 4, 2), ("s", day(7), day(8), 2, 1)]


def test_one_days_refresh_leaves_other_months_and_the_version_before_it(spark, sf001, tmp_path):
    months = catalog.history_month_rewrite(spark, sf001, store_root=f"{tmp_path}/store").collect()
    store = HS.HistoryStore(spark, f"{tmp_path}/store")
    new = int(store.latest().version)
    before, after = store.month_folders(new - 1), store.month_folders(new)
    assert {r.rewritten for r in months} == {True, False}
    for r in months:
        name = f"{r.month:%Y-%m}"
        assert (before.get(name) != after[name]) == r.rewritten
    assert store.read(new - 1).count() == catalog.load_history(spark, sf001).count()
