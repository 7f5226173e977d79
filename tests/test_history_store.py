"""The versioned history store: whole and month-incremental versions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from puddlecast.sources import history_store as HS

SCHEMA = "station_id string, date date, rainfall_mm double"


def rows_of(df):
    return sorted((r.station_id, r.date, r.rainfall_mm)
                  for r in df.select("station_id", F.to_date("date").alias("date"),
                                     "rainfall_mm").collect())


def test_month_write_rewrites_only_named_months(spark, tmp_path):
    store = HS.HistoryStore(spark, str(tmp_path / "store"))
    first = [("a", date(2025, 10, 30), 1.0), ("a", date(2025, 11, 2), 2.0),
             ("b", date(2025, 12, 1), None)]
    v1 = store.write(spark.createDataFrame(first, SCHEMA))
    before = store.month_folders(v1)
    assert sorted(before) == ["2025-10", "2025-11", "2025-12"]

    # November changes and January is new; October and December carry over.
    changed = [("a", date(2025, 11, 2), 5.0), ("c", date(2025, 11, 9), 0.0),
               ("a", date(2026, 1, 3), 3.5)]
    v2 = store.write(spark.createDataFrame(changed, SCHEMA),
                     months=["2025-11", "2026-01"])
    after = store.month_folders(v2)
    assert sorted(after) == ["2025-10", "2025-11", "2025-12", "2026-01"]
    assert after["2025-10"] == before["2025-10"]
    assert after["2025-12"] == before["2025-12"]
    assert after["2025-11"] != before["2025-11"]

    assert rows_of(store.read()) == sorted([
        ("a", date(2025, 10, 30), 1.0), ("a", date(2025, 11, 2), 5.0),
        ("c", date(2025, 11, 9), 0.0), ("b", date(2025, 12, 1), None),
        ("a", date(2026, 1, 3), 3.5)])
    assert rows_of(store.read(v1)) == sorted(first)
    assert rows_of(store.read(v2, months=["2025-12"])) == [("b", date(2025, 12, 1), None)]


def test_first_month_write_is_whole_and_empty_versions_read_empty(spark, tmp_path):
    store = HS.HistoryStore(spark, str(tmp_path / "store"))
    # With nothing published yet there is nothing to carry over.
    v1 = store.write(spark.createDataFrame([("a", date(2025, 10, 1), 1.0)], SCHEMA),
                     months=["2025-10"])
    assert sorted(store.month_folders(v1)) == ["2025-10"]
    empty = HS.HistoryStore(spark, str(tmp_path / "empty"))
    v = empty.write(spark.createDataFrame([], SCHEMA))
    df = empty.read(v)
    assert df.count() == 0 and "rainfall_mm" in df.columns


def test_a_fresh_store_object_sees_published_parts(spark, tmp_path):
    root = str(tmp_path / "store")
    store = HS.HistoryStore(spark, root)
    store.write(spark.createDataFrame([("a", date(2025, 10, 1), 1.0)], SCHEMA))
    store.write(spark.createDataFrame([("a", date(2025, 11, 1), 2.0)], SCHEMA),
                months=["2025-11"])
    again = HS.HistoryStore(spark, root)
    assert rows_of(again.read()) == [("a", date(2025, 10, 1), 1.0), ("a", date(2025, 11, 1), 2.0)]


def test_incremental_refresh_equals_a_whole_refresh(spark, sf001, tmp_path):
    from puddlecast.plans import catalog
    from puddlecast.plans import jobs as J
    from puddlecast.sources.tables import Tables

    t = Tables(spark, sf001)
    stored = catalog.load_history(spark, sf001)
    run = catalog.newest_run(spark, sf001)

    whole = J.refresh(spark, stored, t.gauge_pulls, t.gauge_readings,
                      HS.HistoryStore(spark, str(tmp_path / "whole")), run)

    store = HS.HistoryStore(spark, str(tmp_path / "months"))
    v1 = store.write(stored)
    inc = J.refresh(spark, None, t.gauge_pulls, t.gauge_readings, store, run)
    assert rows_of(inc.merged) == rows_of(whole.merged)
    assert sorted(inc.changes.collect()) == sorted(whole.changes.collect())

    # Only the months the run touched were written again.
    touched = {r[0] for r in whole.merged.exceptAll(stored.select(*whole.merged.columns))
               .select(F.date_format("date", "yyyy-MM")).distinct().collect()}
    before, after = store.month_folders(v1), store.month_folders(inc.version)
    assert set(after) >= set(before)
    kept = {m for m in before if after[m] == before[m]}
    assert kept and not (kept & touched)


def test_readers_see_an_export_only_once_it_is_complete(spark, tmp_path):
    root, day = f"{tmp_path}/export", date(2025, 10, 1)
    with pytest.raises(FileNotFoundError):
        HS.read_csv_export(spark, root)
    first = [("a", day, 1.0000000000000002), ("b", day, None)]
    HS.export_csv(spark.createDataFrame(first, SCHEMA), root)
    # The second export stops while its files are being written: one of its rows fails.
    failing = spark.createDataFrame([("a", day, 5.0), ("c", day, 6.0)], SCHEMA).withColumn(
        "rainfall_mm", F.when(F.col("station_id") == "c", F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("rainfall_mm")))
    with pytest.raises(Exception, match="stopped"):
        HS.export_csv(failing, root)
    assert rows_of(HS.read_csv_export(spark, root)) == first
    HS.export_csv(spark.createDataFrame([("a", day, 7.5)], SCHEMA), root)
    assert rows_of(HS.read_csv_export(spark, root)) == [("a", day, 7.5)]
