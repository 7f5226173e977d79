"""Comparing, retiring and following versions of the daily history; all rows here are made up for the tests."""

from __future__ import annotations

import random
import shutil
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from puddlecast.operators import features as FT
from puddlecast.operators import versions as VR
from puddlecast.operators.history import upsert
from puddlecast.plans import catalog, jobs
from puddlecast.sources.history_store import HistoryStore

SCHEMA = "station_id string, date date, rainfall_mm double"
START = date(2025, 1, 1)
NAN = float("nan")


def frame(spark, rows: dict):
    return spark.createDataFrame([(*key, mm) for key, mm in rows.items()], SCHEMA).repartition(3)


def batches(seed: int, count: int) -> list[dict]:
    """Daily batches over a few months that add, correct and repeat days, some of them late."""
    r = random.Random(seed)
    value = lambda: r.choice([None, NAN, 0.0, 0.0, 1.5, 4.0])
    return [{(r.choice("abc"), START + timedelta(days=max(0, 10 * k - r.choice([0, 1, 2, 45])))): value()
             for _ in range(r.randint(0, 6))} for k in range(count)]


def text(rows) -> list[str]:
    return sorted(str(tuple(r)) for r in rows)


def test_changes_are_found_without_reading_equal_months(spark, tmp_path):
    first = {("a", START): 1.0, ("a", START + timedelta(days=40)): None, ("b", START + timedelta(days=40)): NAN,
             ("a", START + timedelta(days=70)): 2.0, ("b", START + timedelta(days=70)): 3.0}
    second = first | {("a", START + timedelta(days=70)): 2.0000001, ("b", START + timedelta(days=70)): NAN,
                      ("c", START + timedelta(days=100)): None}
    store = HistoryStore(spark, f"{tmp_path}/store")
    store.write(frame(spark, first), digest=True)
    # February is written again with the same rows, January is carried over.
    store.write(frame(spark, second), digest=True, months=["2025-02", "2025-03", "2025-04"])
    assert store.month_folders(1)["2025-02"] != store.month_folders(2)["2025-02"]
    assert VR.differing_months(store, 1, 2) == ["2025-03", "2025-04"]
    for month in ("2025-01", "2025-02"):  # equal months could be gone altogether
        for version in (1, 2):
            shutil.rmtree(store.month_folders(version)[month].removeprefix("file:"), ignore_errors=True)
    day = START + timedelta(days=70)
    assert text(VR.version_changes(store, 1, 2).collect()) == text(
        [("b", day, "changed", 3.0, NAN), ("c", START + timedelta(days=100), "added", None, None)])
    assert text(VR.version_changes(store, 2, 1).collect()) == text(
        [("b", day, "changed", NAN, 3.0), ("c", START + timedelta(days=100), "removed", None, None)])


def test_changes_lead_from_one_version_to_the_other(spark, sf001):
    found = catalog.history_version_changes(spark, sf001).collect()
    back = catalog.history_version_changes(spark, sf001, "2025-12-14", "2025-11-16").collect()
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert text(back) == text((r[0], r[1], turned[r[2]], r[4], r[3]) for r in found)
    assert {r.change for r in found} == {"added", "changed"}
    assert catalog.history_version_changes(spark, sf001, "2025-12-14", "2025-12-14").collect() == []


def test_only_unneeded_month_copies_can_be_removed(spark, tmp_path):
    store, stored = HistoryStore(spark, f"{tmp_path}/store"), {("a", START + timedelta(days=k)): 1.0 for k in range(50)}
    later = batches(3, 9)
    merged, versions = dict(stored), [dict(stored)]
    store.write(frame(spark, merged), version=0)
    for number, batch in enumerate(later, 1):
        merged |= batch
        versions.append(dict(merged))
        months = {f"{d:%Y-%m}" for _, d in batch}
        store.write(frame(spark, merged), version=number, months=months)
    rows = [(*key, number) for number, batch in enumerate(later, 1) for key in batch]
    copies = VR.month_copies(frame(spark, stored), spark.createDataFrame(rows, "station_id string, date date, version int"),
                             len(later), keep=3).collect()
    for copy in copies:
        month, own = f"{copy.month:%Y-%m}", store.month_folders(copy.written_in)
        using = [v for v in store.records() if store.month_folders(v).get(month) == own[month]]
        assert (min(using), max(using)) == (copy.written_in, copy.last_used_in)
        assert copy.rows == sum(f"{d:%Y-%m}" == month for _, d in versions[copy.written_in])
    gone = store.unneeded_folders(3)
    assert {store.month_folders(c.written_in)[f"{c.month:%Y-%m}"] for c in copies if c.removable} == set(gone) and gone
    for folder in gone:
        shutil.rmtree(folder.removeprefix("file:"))
    for number in range(len(later) - 2, len(later) + 1):
        assert store.read(number).count() == len(versions[number])


def test_the_newest_copy_of_each_month_is_needed(spark, sf001):
    copies = catalog.retire_history_versions(spark, sf001)
    newest = copies.groupBy("month").agg(F.max_by("removable", "written_in").alias("removable"), F.sum("rows"))
    assert not newest.where("removable").count() and copies.where("removable").count()


@pytest.mark.parametrize("seed", [1, 2])
def test_refreshed_features_equal_a_full_computation(spark, tmp_path, seed):
    r = random.Random(seed)
    history = {(s, START + timedelta(days=d)): r.choice([None, 0.0, 2.0, 7.5]) for s in "abcd"
               for d in r.sample(range(120), 60)}
    store = HistoryStore(spark, f"{tmp_path}/features")
    store.write(FT.add_rolling_features(frame(spark, history)), extra_columns=tuple(FT.FEATURES))
    for batch in batches(seed, 12)[-5:]:
        changed = {k for k, mm in batch.items() if k not in history or str(history[k]) != str(mm)}
        history |= batch
        table = jobs.stored_features(store, int(store.latest().version))
        got = jobs.refresh_features(store, table, frame(spark, batch))
        whole = FT.add_rolling_features(frame(spark, history))
        assert text(got.drop("recomputed").collect()) == text(whole.select(*got.drop("recomputed").columns).collect())
        days = {s: sorted(d for o, d in history if o == s) for s in "abcd"}
        reached = {(s, days[s][k]) for s, d in changed for k in range(days[s].index(d), min(days[s].index(d) + 7, len(days[s])))}
        assert {(x.station_id, x.date) for x in got.where("recomputed").collect()} == reached


def test_a_second_refresh_of_the_same_day_recomputes_nothing(spark, sf001, tmp_path):
    first = catalog.refresh_feature_table(spark, sf001, store_root=f"{tmp_path}/features")
    assert {row[0] for row in first.select("recomputed").distinct().collect()} == {True, False}
    store = HistoryStore(spark, f"{tmp_path}/features")
    version = int(store.latest().version)
    again = jobs.refresh_features(store, jobs.stored_features(store, version), first.drop("recomputed"))
    assert not again.where("recomputed").count() and int(store.latest().version) == version
    merged = FT.add_rolling_features(upsert(catalog.load_history(spark, sf001), first.select("station_id", "date", "rainfall_mm")))
    near = [F.round(c, 4) for c in FT.FEATURES]
    assert merged.select("station_id", "date", *near).exceptAll(first.select("station_id", "date", *near)).count() == 0
