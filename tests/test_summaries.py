"""Rain quantiles of spans of months, answered from monthly summaries."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pytest

from puddlecast.operators import summaries as SM
from puddlecast.plans import catalog
from puddlecast.sources.tables import Tables


def check(rows, values: dict) -> None:
    """Each answer is a value whose rank is within 1% of the wanted one (at least one rank)."""
    months = {basin: sorted({m for b, m in values if b == basin}) for basin, _ in values}
    spans = {(b, f, l) for b, found in months.items() for f in found for l in found if f <= l}
    assert len(rows) == len(spans) and {(r.basin, r.first_month, r.last_month) for r in rows} == spans
    for row in rows:
        own = sorted(v for (b, m), found in values.items() if b == row.basin and row.first_month <= m <= row.last_month
                     for v in found)
        assert row.days == len(own)
        for answer, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            wanted, slack = math.ceil(q * len(own)), max(1, 0.01 * len(own))
            low, high = own.index(answer) + 1, len(own) - own[::-1].index(answer)
            assert low - slack <= wanted <= high + slack


def grouped(history, basins) -> dict:
    values: dict = {}
    for station, day, mm in history:
        if mm is not None and not math.isnan(mm):
            values.setdefault((basins.get(station), day.replace(day=1)), []).append(mm)
    return values


def test_summaries_answer_every_span_within_the_rank_error(spark, tmp_path):
    r = random.Random(6)
    basins = {f"s{k}": ["north", "south ", None][k % 3] for k in range(60)}
    rows = [(s, date(2025, 1, 1) + timedelta(days=d), r.choice([0.0, 0.0, r.expovariate(0.2), math.nan, None]))
            for s in [*basins, "unlisted"] for d in range(0, 400) if s != "s1" or d < 20 or d > 200]
    history = spark.createDataFrame(rows, "station_id string, date date, rainfall_mm double")
    stations = spark.createDataFrame(list(basins.items()), "station_id string, basin string")
    SM.monthly_summaries(history, stations).write.parquet(f"{tmp_path}/summaries")
    check(SM.span_quantiles(spark.read.parquet(f"{tmp_path}/summaries")).collect(), grouped(rows, basins))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_the_query_keeps_the_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    history = [tuple(r) for r in catalog.load_history(spark, path).select("station_id", "date", "rainfall_mm").collect()]
    basins = dict(map(tuple, Tables(spark, path).gauge_stations.select("station_id", "basin").collect()))
    check(catalog.period_rain_quantiles(spark, path).collect(), grouped(history, basins))
