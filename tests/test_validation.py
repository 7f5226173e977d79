"""Judging the classifier on months that it has not seen."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from puddlecast.operators import validation as V
from puddlecast.operators.features import FEATURES
from puddlecast.plans import catalog


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return catalog.training_set(spark, sf001).checkpoint()


def softmax(model, row) -> dict[int, float]:
    scores = {c: model.weight(c, "intercept") + sum(model.weight(c, f) * row[f] for f in FEATURES) for c in model.classes}
    return {c: math.exp(s) / sum(math.exp(x) for x in scores.values()) for c, s in scores.items()}


def test_each_month_is_scored_by_the_model_of_earlier_months(rows):
    months = V.with_month(rows)
    own = months.collect()
    got = {r.month: r for r in V.forward_validation(rows).collect()}
    models = V.month_models(months)
    assert set(got) == {m.month for m, _ in models} and got
    for month, model in models:
        before, test = [r for r in own if r.month < month.month], [r for r in own if r.month == month.month]
        counts = [sum(r.target == c for r in before) for c in (0, 1, 2)]
        chances = [(r.target, softmax(model, r)) for r in test]
        losses = [-math.log(p[t]) for t, p in chances if t in p]
        row = got[month.month]
        assert (row.train_rows, row.test_rows) == (len(before), len(test))
        assert row.accuracy == pytest.approx(sum(max(p, key=p.get) == t for t, p in chances) / len(test))
        assert row.baseline == pytest.approx(sum(t == counts.index(max(counts)) for t, _ in chances) / len(test))
        assert row.log_loss == pytest.approx(sum(losses) / len(losses))


def test_a_months_rows_never_change_the_model_that_scores_it(rows):
    months = V.with_month(rows)
    models = V.month_models(months)
    last = models[-1][0].month
    changed = months.withColumns({f: F.when(F.col("month") == F.lit(last), 99.0).otherwise(F.col(f)) for f in FEATURES}
                                 ).withColumn("target", F.when(F.col("month") == F.lit(last), 0).otherwise(F.col("target")))
    again = V.month_models(changed)
    assert [m for m, _ in again] == [m for m, _ in models]
    for (_, a), (_, b) in zip(models, again):
        assert a.weights == pytest.approx(b.weights)


def test_classes_that_are_new_in_a_month_count_as_wrong(spark):
    day = lambda m, d: date(2025, m, d)
    built = [(k, "s", day(m, k + 1), *[float(v)] * 5, t) for k, (m, v, t) in enumerate(
        [(1, 0, 0), (1, 0, 0), (2, 9, 2), (2, 8, 2), (3, 0, 0), (3, 4, 1), (4, 5, 1), (4, math.nan, 1)])]
    schema = "obs_id long, station_id string, date date, " + ", ".join(f"{f} double" for f in FEATURES) + ", target int"
    got = V.forward_validation(spark.createDataFrame(built, schema)).orderBy("month").collect()
    assert [(r.month, r.train_rows, r.test_rows, r.accuracy, r.baseline) for r in got] == [
        (day(3, 1), 4, 2, 0.5, 0.5), (day(4, 1), 6, 1, 1.0, 0.0)]
    only_new = V.forward_validation(spark.createDataFrame([r for r in built if r[0] in (0, 2, 5)], schema)).collect()
    assert [(r.accuracy, r.log_loss) for r in only_new] == [(0.0, None)]
    assert V.forward_validation(spark.createDataFrame([], schema)).collect() == []
