"""Choosing features by unseen months, and what the trained model says of dry days ahead."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from puddlecast.operators import features as FT
from puddlecast.operators import scoring as S
from puddlecast.operators import validation as V
from puddlecast.plans import catalog, jobs


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return V.with_month(catalog.training_set(spark, sf001)).checkpoint()


def test_without_a_month_to_judge_nothing_is_chosen(spark, rows, tmp_path):
    got = jobs.choose_features(spark, rows.where("target = 0").drop("month"), f"{tmp_path}/model").collect()
    assert {(r.test_rows, r.log_loss, r.chosen) for r in got} == {(0, None, False)} and not list(tmp_path.iterdir())


def test_dry_days_ahead_equal_features_of_a_lengthened_history(spark):
    day = lambda d: date(2025, 3, 1) + timedelta(days=d)
    rain = {"wet": [9.0] * 9, "short": [4.0], "gap": [1.0, None, 6.0], "nan": [2.0, math.nan], "none": [None], "dry": [0.0] * 8}
    schema = "station_id string, date date, rainfall_mm double"
    history = spark.createDataFrame([(s, day(2 * d), mm) for s, values in rain.items() for d, mm in enumerate(values)], schema)
    weights = {(0, "intercept"): 1.0, (2, "rain_1d"): 1.0, (1, "rain_5d"): 0.1}
    model = S.LinearModel(("rain_1d", "rain_5d"), (0, 1, 2), weights)
    got = {r.station_id: r for r in S.drying_outlook(FT.dry_days_ahead(FT.newest_days(history, 7), 7), model).collect()}
    for station, values in rain.items():
        found = []
        for ahead in range(8):
            longer = values + [0.0] * ahead
            one, five = ([v for v in longer[-n:] if v is not None] for n in (1, 5))
            scores = [1.0, 0.1 * sum(five), sum(one)]
            found.append(None if not one or not five or math.isnan(sum(five)) else scores.index(max(scores)))
        newest = day(2 * (len(values) - 1))
        after = found.index(0) if 0 in found else None
        assert tuple(got[station]) == (station, newest, found[0], after, None if after is None else newest + timedelta(days=after))
    never = S.LinearModel(("rain_1d",), (0, 1), {(1, "intercept"): 1.0})
    assert all(r.dry_on is None for r in S.drying_outlook(FT.dry_days_ahead(FT.newest_days(history, 7), 7), never).collect())
