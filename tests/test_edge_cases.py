"""Edge cases of parsing, totals, features, merges and windows, on small built rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from puddlecast.operators import daily as D
from puddlecast.operators import features as FT
from puddlecast.operators import history as H
from puddlecast.operators import pulls as PL
from puddlecast.operators import report as R
from puddlecast.operators import scoring as S
from puddlecast.sources.tables import conform

PULL = dict(run_id=1, station_id="S1", mode="latest", days=7, start_date=None, end_date=None,
            as_of=date(2024, 1, 10), pulled_at=datetime(2024, 1, 10, 6), landed_at=datetime(2024, 1, 10, 6, 1),
            http_status=200, item_limit=10000)


def pulls_df(spark, rows):
    full = [dict(PULL, **r) for r in rows]
    cols = ["pull_id", "run_id", "station_id", "measure_id", "mode", "days", "start_date", "end_date",
            "as_of", "pulled_at", "landed_at", "http_status", "item_limit"]
    return conform(spark.createDataFrame([tuple(r.get(c) for c in cols) for r in full],
                                         "pull_id bigint, run_id bigint, station_id string, measure_id string, "
                                         "mode string, days int, start_date string, end_date string, as_of date, "
                                         "pulled_at timestamp_ntz, landed_at timestamp_ntz, http_status int, "
                                         "item_limit int"), "gauge_pulls")


def readings_df(spark, rows):
    return spark.createDataFrame(rows, "pull_id bigint, measure_id string, date_time string, value string, reading_uri string")


def totals(spark, pulls, readings):
    return {(r.station_id, r.date): r.rainfall_mm
            for r in D.unit_daily_totals(pulls_df(spark, pulls), readings_df(spark, readings)).collect()}


def test_bad_values_dropped_and_missing_time_ignored(spark):
    got = totals(spark, [dict(pull_id=1, measure_id="m")], [
        (1, "m", "2024-01-05T00:00:00Z", "0.2", "u1"), (1, "m", "2024-01-05T01:00:00Z", "0.4", "u2"),
        (1, "m", "2024-01-06T00:00:00Z", "x", "u3"), (1, "m", "2024-01-07T00:00:00Z", None, "u4"),
        (1, "m", None, "5.0", "u5")])
    assert got == {("S1", date(2024, 1, 5)): pytest.approx(0.6)}
    assert got[("S1", date(2024, 1, 5))] == 0.6  # exact decimal sum, not 0.6000000000000001


def test_malformed_time_rejects_the_whole_unit(spark):
    got = totals(spark, [dict(pull_id=1, measure_id="m"), dict(pull_id=2, measure_id="n")], [
        (1, "m", "junk", "1.0", "u1"), (2, "n", "2024-01-05T00:00:00Z", "1.0", "u2")])
    assert got == {}


def test_lower_case_t_and_trailing_blank_are_malformed(spark):
    df = readings_df(spark, [(1, "m", "2024-01-05t00:00:00Z", "1", "a"),
                             (1, "m", "2024-01-05T00:00:00Z ", "1", "b"),
                             (1, "m", "2024-02-30T00:00:00Z", "1", "c"),
                             (1, "m", "2024-01-05T00:00:60Z", "1", "d"),
                             (1, "m", "2024-01-05T00:00:00Z", "1", "e")])
    from puddlecast.operators.diagnostics import malformed_times
    assert sorted(r.reading_uri for r in malformed_times(df).collect()) == ["a", "b", "c", "d"]


def test_nan_makes_the_total_nan(spark):
    got = totals(spark, [dict(pull_id=1, measure_id="m")], [
        (1, "m", "2024-01-05T00:00:00Z", "1.0", "u1"), (1, "m", "2024-01-05T01:00:00Z", "NaN", "u2")])
    assert math.isnan(got[("S1", date(2024, 1, 5))])


def test_two_measures_at_one_instant_are_added(spark):
    got = totals(spark, [dict(pull_id=1, measure_id="a"), dict(pull_id=2, measure_id="b")], [
        (1, "a", "2024-01-05T00:00:00Z", "1.0", "u1"), (2, "b", "2024-01-05T00:00:00Z", "1.0", "u2")])
    assert got == {("S1", date(2024, 1, 5)): 2.0}


def test_days_split_at_utc_midnight_in_another_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = totals(spark, [dict(pull_id=1, measure_id="m")], [
            (1, "m", "2024-01-05T23:45:00Z", "1.0", "u1"), (1, "m", "2024-01-06T00:00:00Z", "2.0", "u2")])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == {("S1", date(2024, 1, 5)): 1.0, ("S1", date(2024, 1, 6)): 2.0}


def test_truncated_page_is_rejected(spark):
    pulls = [dict(pull_id=1, measure_id="m", item_limit=2)]
    rows = [(1, "m", "2024-01-05T00:00:00Z", "1", "a"), (1, "m", "2024-01-05T01:00:00Z", "1", "b")]
    assert totals(spark, pulls, rows) == {}
    checks = PL.pull_checks(pulls_df(spark, pulls), PL.pull_day_stats(readings_df(spark, rows)))
    assert [r.reason for r in checks.collect()] == ["truncated"]


def test_latest_window_spans_eight_dates_and_ignores_start(spark):
    w = PL.with_window(pulls_df(spark, [dict(pull_id=1, measure_id="m", start_date="2023-01-01")])).collect()[0]
    assert (w.window_start, w.window_end, w.day_count) == (date(2024, 1, 3), date(2024, 1, 10), 8)


def test_unknown_mode_and_bad_dates_void_the_window(spark):
    rows = PL.with_window(pulls_df(spark, [
        dict(pull_id=1, measure_id="m", mode="LATEST"),
        dict(pull_id=2, measure_id="m", mode="historical", days=None, start_date="2024-13-01"),
        dict(pull_id=3, measure_id="m", mode="historical", days=None)])).orderBy("pull_id").collect()
    assert (rows[0].mode_ok, rows[0].window_start) == (False, None)
    assert (rows[1].mode_ok, rows[1].window_start, rows[1].window_end) == (True, None, None)
    assert (rows[2].window_start, rows[2].window_end) == (date(2023, 10, 12), date(2024, 1, 10))


def history(spark, rows, station="S1"):
    return spark.createDataFrame([(station, date(2024, 1, d), v) for d, v in rows],
                                 "station_id string, date date, rainfall_mm double")


def test_row_frames_reach_back_across_missing_days(spark):
    f = {r.date.day: r for r in FT.add_rolling_features(history(spark, [(1, 5.0), (2, 10.0), (10, 2.0)])).collect()}
    assert (f[10].rain_2d, f[10].rain_7d) == (12.0, 17.0)
    assert (f[1].rain_1d, f[2].rain_2d) == (5.0, 15.0)


def test_all_null_frame_is_null(spark):
    f = {r.date.day: r.rain_2d for r in
         FT.add_rolling_features(history(spark, [(1, None), (2, 1.0), (3, None), (4, None)])).collect()}
    assert f == {1: None, 2: 1.0, 3: 1.0, 4: None}


def test_stations_do_not_affect_each_other(spark):
    a = history(spark, [(1, 1.0), (2, 2.0), (3, 3.0)], "A")
    b = history(spark, [(1, 9.0), (2, 8.0), (3, 7.0)], "B")
    both = {(r.station_id, r.date): r.rain_7d for r in FT.add_rolling_features(a.unionByName(b)).collect()}
    alone = {(r.station_id, r.date): r.rain_7d for r in FT.add_rolling_features(a).collect()}
    assert {k: v for k, v in both.items() if k[0] == "A"} == alone


def test_upsert_replaces_days_whole_and_is_idempotent(spark):
    stored = history(spark, [(1, 1.0), (2, 2.0)])
    incoming = history(spark, [(2, 6.0), (3, 7.0)])
    merged = H.upsert(stored, incoming)
    assert {r.date.day: r.rainfall_mm for r in merged.collect()} == {1: 1.0, 2: 6.0, 3: 7.0}
    again = H.upsert(merged, incoming)
    assert sorted(again.collect()) == sorted(merged.collect())
    c = H.upsert_changes(stored, incoming).collect()[0]
    assert (c.stored_rows, c.added, c.updated, c.merged_rows) == (2, 1, 1, 3)


def test_newest_unit_wins_whatever_the_read_order(spark):
    t = spark.createDataFrame([
        (1, "S1", date(2024, 1, 2), 2.0, datetime(2024, 1, 3)),
        (2, "S1", date(2024, 1, 2), 6.0, datetime(2024, 1, 4)),
        (3, "S1", date(2024, 1, 2), 4.0, datetime(2024, 1, 4))],
        "run_id bigint, station_id string, date date, rainfall_mm double, pulled_at timestamp_ntz")
    for df in (t, t.orderBy(F.col("run_id").desc()), t.repartition(3)):
        r = D.keep_last_unit(df).collect()[0]
        assert (r.run_id, r.rainfall_mm) == (3, 4.0)


def test_stored_copies_keep_latest_write_then_larger_value(spark):
    raw = spark.createDataFrame([
        ("S1", "2024-01-01", 1.0, None, datetime(2024, 1, 2)),
        ("S1", "2024-01-01", 3.0, None, datetime(2024, 1, 5)),
        ("S1", "2024-01-01", None, None, datetime(2024, 1, 5)),
        ("S1", "2024-02-30", 9.0, None, datetime(2024, 1, 5))],
        "station_id string, date string, rainfall_mm double, rain_7d double, written_at timestamp_ntz")
    loaded = H.conform_history(raw)
    assert [(r.date, r.rainfall_mm) for r in loaded.rows.collect()] == [(date(2024, 1, 1), 3.0)]
    assert loaded.bad_dates.count() == 1


def test_history_binds_columns_by_name(spark):
    raw = spark.createDataFrame([("2024-01-01", "x", 2.5, "S1", datetime(2024, 1, 2))],
                                "date string, extra string, rainfall_mm double, station_id string, written_at timestamp_ntz")
    assert H.conform_history(raw).rows.collect()[0].rainfall_mm == 2.5


def test_missing_history_is_empty_and_strict_read_fails(spark, tmp_path):
    assert H.load_history(spark, str(tmp_path / "absent")).rows.count() == 0
    with pytest.raises(FileNotFoundError):
        H.load_history_strict(spark, str(tmp_path / "absent"))


def test_seven_zero_days_give_zero_bars_newest_first(spark):
    h = history(spark, [(d, 0.0) for d in (3, 1, 7, 2, 6, 4, 5)])
    bars = FT.recent_bars(FT.newest_days(h, 7)).orderBy("rank").collect()
    assert [b.date.day for b in bars] == [7, 6, 5, 4, 3, 2, 1]
    assert all(b.pct == 0.0 for b in bars)


def test_report_bars_scale_to_the_wettest(spark):
    h = history(spark, [(1, 5.0), (2, 10.0), (3, 2.0)])
    model = S.model_from_rows([(0, "intercept", 0.0)])
    current = S.score(FT.latest_features(FT.newest_days(h, 7)), model)
    rep = R.status_report(current, FT.recent_bars(FT.newest_days(h, 7))).collect()[0]
    assert (rep.condition, rep.colour, rep.rain_1d, rep.rain_3d, rep.rain_7d) == ("Dry", "#22c55e", 2.0, 17.0, 17.0)
    assert [b.pct for b in rep.bars] == [20.0, 100.0, 50.0]


def test_scoring_ties_go_to_the_lowest_class_and_nulls_give_null(spark):
    model = S.model_from_rows([(0, "intercept", 0.0), (1, "intercept", 0.0), (1, "rain_1d", 1.0)])
    df = spark.createDataFrame([(0.0,), (1.0,), (-1.0,), (None,)], "rain_1d double")
    got = [r.prediction for r in S.score(df, model).collect()]
    assert got == [0, 1, 0, None]


def test_late_landing_counts_each_overtaking_pull_once(spark):
    t = datetime
    pulls = pulls_df(spark, [
        dict(pull_id=1, measure_id="m", pulled_at=t(2024, 1, 1, 6), landed_at=t(2024, 1, 3, 6)),
        dict(pull_id=2, measure_id="m", pulled_at=t(2024, 1, 2, 6), landed_at=t(2024, 1, 2, 6, 0, 30)),
        dict(pull_id=3, measure_id="m", pulled_at=t(2024, 1, 2, 9), landed_at=t(2024, 1, 2, 9, 0, 5)),
        dict(pull_id=4, measure_id="x", pulled_at=t(2024, 1, 2, 6), landed_at=t(2024, 1, 2, 7))])
    from puddlecast.operators.diagnostics import late_landings
    rows = late_landings(pulls).collect()
    assert [(r.pull_id, r.overtaken_by, r.delay_s) for r in rows] == [(1, 2, 172800)]
