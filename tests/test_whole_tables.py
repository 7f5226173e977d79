"""Queries without reference SQL over whole tables, against plain Python."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from puddlecast.operators import report as R
from puddlecast.operators.features import FEATURES
from puddlecast.plans import catalog


@pytest.fixture(scope="module", params=["tables", "odd tables"])
def folder(request, sf001, odd) -> str:
    return sf001 if request.param == "tables" else odd


def table(spark, folder: str, name: str) -> list:
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def real_time(text: str | None, form: str) -> datetime | None:
    """The time that a text names in exactly this form."""
    try:
        found = datetime.strptime(text or "", form)
    except ValueError:
        return None
    return found if found.strftime(form) == text else None


def items_of(response) -> list | None:
    """The items of a usable response."""
    try:
        body = json.loads(response.body or "")
    except ValueError:
        return None
    found = body.get("items") if isinstance(body, dict) else None
    return found if response.http_status == 200 and isinstance(found, list) else None


def stored_days(spark, folder: str) -> dict:
    best = {}
    for r in table(spark, folder, "daily_history"):
        day = real_time(r.date, "%Y-%m-%d")
        if day:
            rank = (r.written_at, r.rainfall_mm is not None, r.rainfall_mm or 0.0)
            best[r.station_id, day.date()] = max(best.get((r.station_id, day.date()), rank), rank)
    return {key: mm if known else None for key, (_, known, mm) in best.items()}


def test_responses_are_listed_or_quarantined(spark, folder):
    responses = table(spark, folder, "api_responses")
    wanted, usable = defaultdict(set), defaultdict(bool)
    for r in responses:
        if r.kind == "measures":
            found = items_of(r)
            usable[r.station_id] |= found is not None
            wanted[r.station_id] |= {i["@id"] for i in found or [] if isinstance(i, dict) and i.get("@id") is not None}
    got = {tuple(map(str, r)) for r in catalog.discover_measures(spark, folder).collect()}
    assert got == {tuple(map(str, (s, sorted(wanted[s]), len(wanted[s]), ok, bool(wanted[s])))) for s, ok in usable.items()}
    unread = catalog.api_page_quarantine(spark, folder).collect()
    assert sorted(r.response_id for r in unread) == sorted(
        r.response_id for r in responses if r.kind == "readings" and items_of(r) is None)
    assert all(r.reason for r in unread)


def number(value) -> float | None:
    if isinstance(value, str):
        try:
            value = float(value)
        except ValueError:
            return None
    return float(value) if isinstance(value, (int, float)) and math.isfinite(value) else None


def test_raw_responses_refresh_the_history(spark, folder):
    answered = defaultdict(list)
    for r in table(spark, folder, "api_responses"):
        if r.kind == "readings" and r.pull_id is not None:
            answered[r.pull_id].append(items_of(r))
    good, sums = defaultdict(lambda: True), defaultdict(dict)
    for pull in table(spark, folder, "gauge_pulls"):
        if pull.pull_id not in answered:
            continue
        unit, pages = (pull.run_id, pull.station_id), answered[pull.pull_id]
        items = [i for page in pages for i in page or []]
        times = [real_time(i.get("dateTime"), "%Y-%m-%dT%H:%M:%SZ") for i in items]
        good[unit] &= (None not in pages and len(items) < pull.item_limit and pull.mode in ("latest", "historical")
                       and all(t or i.get("dateTime") is None for t, i in zip(times, items)))
        if pull.mode == "latest":
            first, last = pull.as_of - timedelta(days=pull.days or 0), pull.as_of
        else:
            first = date.fromisoformat(pull.start_date) if pull.start_date else pull.as_of - timedelta(days=90)
            last = date.fromisoformat(pull.end_date) if pull.end_date else pull.as_of
        for time, item in zip(times, items):
            mm = number(item.get("value"))
            if time and mm is not None and first <= time.date() <= last:
                sums[unit][time.date()] = sums[unit].get(time.date(), 0.0) + mm
    wanted = stored_days(spark, folder)
    for (run, station), days in sorted(sums.items()):
        if good[run, station]:
            wanted |= {(station, day): mm for day, mm in days.items()}
    got = {(r.station_id, r.date): r.rainfall_mm for r in catalog.refresh_from_pages(spark, folder).collect()}
    assert got == pytest.approx(wanted, nan_ok=True)


def test_unreadable_rows_are_reported(spark, folder):
    bad = catalog.load_history_bad_dates(spark, folder).collect()
    assert sorted(r.date for r in bad) == sorted(
        r.date for r in table(spark, folder, "daily_history") if not real_time(r.date, "%Y-%m-%d"))
    parsed = {r.obs_id for r in catalog.parse_observations(spark, folder).collect()}
    aside = {r.obs_id for r in catalog.observation_quarantine(spark, folder).collect()}
    everything = table(spark, folder, "track_observations")
    unknown = {r.obs_id for r in everything if r.state not in ("Dry", "Some puddles", "Lots puddles")}
    assert unknown <= aside and parsed | aside == {r.obs_id for r in everything} and not parsed & aside


def test_quantiles_are_within_one_percent_of_their_rank(spark, folder):
    values = defaultdict(list)
    for (station, _), mm in stored_days(spark, folder).items():
        if mm is not None and not math.isnan(mm):
            values[station].append(mm)
    got = {r.station_id: r for r in catalog.daily_rain_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for station, own in values.items():
        own.sort()
        for answer, q in ((got[station].p50, 0.5), (got[station].p90, 0.9)):
            rank, slack = math.ceil(q * len(own)), max(1, 0.01 * len(own))
            assert own.index(answer) + 1 - slack <= rank <= len(own) - own[::-1].index(answer) + slack
        assert got[station].days == len(own)


def chances(weights: dict, row, features) -> dict[int, float]:
    scores = {c: w["intercept"] + sum(w[f] * row[f] for f in features) for c, w in weights.items()}
    total = sum(math.exp(s - max(scores.values())) for s in scores.values())
    return {c: math.exp(s - max(scores.values())) / total for c, s in scores.items()}


def by_class(rows) -> dict:
    weights = defaultdict(dict)
    for r in rows:
        weights[r.class_code][r.term] = r.weight
    return weights


@pytest.mark.parametrize("name, features, classes", [
    ("train_condition_model", FEATURES, (0, 1, 2)), ("fit_missing_classes", FEATURES, (0, 2)),
    ("train_custom_features", ["rain_1d", "rain_3d", "rain_7d"], (0, 1, 2))])
def test_trained_weights_are_where_the_objective_is_flat(spark, sf001, name, features, classes):
    weights = by_class(getattr(catalog, name)(spark, sf001).collect())
    rows = [r for r in catalog.training_set(spark, sf001).collect()
            if r.target in classes and all(r[f] is not None and not math.isnan(r[f]) for f in features)]
    assert set(weights) == set(classes) and sum(w["intercept"] for w in weights.values()) == pytest.approx(0, abs=1e-9)
    found = [chances(weights, r, features) for r in rows]
    for code, own in weights.items():
        missed = [p[code] - (r.target == code) for p, r in zip(found, rows)]
        assert sum(missed) == pytest.approx(0, abs=0.02)
        for f in features:
            # With two classes one weight vector, the difference of the two, bears the penalty.
            pull = own[f] * (2 if len(classes) == 2 else 1)
            assert sum(m * r[f] for m, r in zip(missed, rows)) + pull == pytest.approx(0, abs=0.05)


def test_the_trained_model_scores_history_alike_everywhere(spark, sf001):
    weights = by_class(catalog.train_condition_model(spark, sf001).collect())
    scored = {(r.station_id, r.date): r for r in catalog.predict_trained(spark, sf001).collect()}
    assert set(scored) == set(stored_days(spark, sf001))
    for r in scored.values():
        if any(r[f] is None for f in FEATURES):
            assert r.prediction is None
        elif not any(math.isnan(r[f]) for f in FEATURES):
            found = chances(weights, r, FEATURES)
            assert found[r.prediction] >= max(found.values()) - 1e-4
    newest = {}
    for station, day in scored:
        newest[station] = max(day, newest.get(station, day))
    current = catalog.predict_current_condition(spark, sf001).collect()
    assert {(r.station_id, r.date, r.prediction) for r in current} == {
        (s, d, scored[s, d].prediction) for s, d in newest.items()}
    assert catalog.model_round_trip(spark, sf001).isEmpty()
    pairs = [(r.target, scored[r.station_id, r.date].prediction) for r in catalog.training_set(spark, sf001).collect()]
    for r in catalog.evaluate_trained_model(spark, sf001).collect():
        if r.class_code is not None:
            wanted = (sum(t == r.class_code for t, _ in pairs), sum(p == r.class_code for _, p in pairs),
                      sum(t == p == r.class_code for t, p in pairs))
            assert (r.support, r.predicted, r.correct) == wanted and r.accuracy == pytest.approx(wanted[2] / wanted[0])
        else:
            assert r.support == len(pairs) and r.correct == sum(t == p for t, p in pairs)


def test_report_numbers_are_shown_as_text(spark, sf001):
    bars = [(date(2025, 3, 2), 2.25, 100.0), (date(2025, 3, 1), None, None)]
    row = ("a", date(2025, 3, 2), None, "#6b7280", "", 2.25, None, 12.0, bars, datetime(2025, 3, 3, 4, 5, 59))
    schema = ("station_id string, date date, condition string, colour string, description string, rain_1d double, rain_3d double, "
              "rain_7d double, bars array<struct<date: date, rainfall_mm: double, pct: double>>, generated_at timestamp")
    got = R.display_text(spark.createDataFrame([row], schema).selectExpr(
        "* except (generated_at)", "timestamp'2025-03-03 04:05:59+00:00' as generated_at")).first()
    assert (got.date, got.condition, got.rain_3d, got.rain_7d) == ("2025-03-02", "Unknown", None, "12.0 mm")
    assert got.generated == "2025-03-03 04:05 UTC"
    assert [tuple(b) for b in got.bars] == [("2025-03-02", got.rain_1d, "100%"), ("2025-03-01", None, None)]
    shown = {r.station_id: r.condition for r in catalog.report_display_text(spark, sf001).collect()}
    assert shown == {r.station_id: r.prediction_label or "Unknown" for r in catalog.current_condition_fixed(spark, sf001).collect()}
