"""The jobs that do I/O: refresh, replay, train, predict, report and export.

Each job reads its inputs, runs the operators and writes its outputs under a
caller-given root on shared storage; it returns DataFrames read back from
what it wrote, so callers see exactly the committed result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from puddlecast.operators import daily as D
from puddlecast.operators import features as FT
from puddlecast.operators import history as H
from puddlecast.operators import model as M
from puddlecast.operators import pulls as PL
from puddlecast.operators import report as R
from puddlecast.operators import scoring as S
from puddlecast.operators import selection as SE
from puddlecast.operators import validation as V
from puddlecast.operators import versions as VR
from puddlecast.session import checkpointed
from puddlecast.sources import history_store as HS


@dataclass
class RefreshResult:
    merged: DataFrame  # station_id, date, rainfall_mm of the published version
    changes: DataFrame  # per station: stored_rows, added, updated, merged_rows
    rejected: DataFrame  # rejected pulls with their first reason
    version: int
    totals: DataFrame  # the unit daily totals that were applied
    handled: dict[str, int]  # readings, written_rows, added, updated and rejected_pulls, counted while they were written


def refresh(spark: SparkSession, stored: DataFrame | None, pulls: DataFrame, readings: DataFrame,
            store: HS.HistoryStore, run_id: int | None = None) -> RefreshResult:
    """Merge landed runs into the stored history and publish a new version.

    With ``run_id`` only that run is applied; otherwise every run is, the
    newest unit winning each station-day.  Stations whose pulls are rejected
    keep their stored days.  What the refresh added, replaced and rejected is
    written beside the version.  ``handled`` is counted by the writes themselves,
    for logs: a task that had to run again may count twice.

    With ``stored`` None the base is the store's newest version, and only
    the months the totals touch are read, merged and rewritten; the new
    version takes every other month from the one before it, so a daily
    refresh costs the months it touches, not the whole history.
    """
    if run_id is not None:
        # Pull ids rise with time, so a run's own range lets the scan skip most of the readings.
        pulls = pulls.where(F.col("run_id") == run_id)
        first, last = pulls.agg(F.min("pull_id"), F.max("pull_id")).first()
        readings = (readings.where(F.col("pull_id").between(first, last))
                    .join(pulls.select("pull_id"), "pull_id", "left_semi"))
    seen = {name: Observation() for name in ("readings", "merged", "changes", "rejected")}
    day_stats = checkpointed(PL.pull_day_stats(readings).observe(seen["readings"], F.sum("rows").alias("readings")))
    checks = PL.pull_checks(pulls, day_stats)
    totals = D.unit_totals(pulls, day_stats)
    note = f"refresh run={run_id if run_id is not None else 'all'}"
    months = None
    if stored is None:
        previous = store.latest()
        if previous is None:
            raise ValueError("the store has no version to refresh; pass the stored history")
        month = F.date_format("date", "yyyy-MM")
        months = [r[0] for r in totals.select(month).distinct().collect()]
        stored = H.conform_history(store.read(int(previous.version), months=months)).rows
    merged = H.upsert(stored, totals)
    version = store.write(merged.observe(seen["merged"], F.count("*").alias("written_rows")), note=note, months=months)
    published = H.conform_history(store.read(version)).rows
    changes = H.upsert_changes(stored, D.keep_last_unit(totals))
    if months is not None:
        changes = over_all_months(changes, station_rows(store, int(previous.version)))
    written = {}
    counts = {"changes": [F.sum("added").alias("added"), F.sum("updated").alias("updated")],
              "rejected": [F.count("*").alias("rejected_pulls")]}
    for name, report in (("changes", changes), ("rejected", PL.rejected_pulls(checks))):
        path = f"{store.root}/reports/{name}-{version}"
        report.observe(seen[name], *counts[name]).write.parquet(path)
        written[name] = stored.sparkSession.read.schema(report.schema).parquet(path)
    handled = {name: n or 0 for observed in seen.values() for name, n in observed.get.items()}
    return RefreshResult(published, written["changes"], written["rejected"], version, totals, handled)


def station_rows(store: HS.HistoryStore, version: int) -> DataFrame:
    """How many days each station has in a version: as its refresh reported, or else counted."""
    try:
        report = store.spark.read.parquet(f"{store.root}/reports/changes-{version}")
        return report.select("station_id", F.col("merged_rows").alias("held"))
    except AnalysisException:
        rows = H.conform_history(store.read(version)).rows
        return rows.groupBy("station_id").agg(F.count("*").alias("held"))


def over_all_months(changes: DataFrame, held: DataFrame) -> DataFrame:
    """Changes that were counted in some months, with each station's rows of all months."""
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (held.join(changes.select("station_id", "added", "updated"), "station_id", "full")
            .select("station_id", F.coalesce("held", F.lit(0)).alias("stored_rows"), count("added"), count("updated"))
            .withColumn("merged_rows", F.col("stored_rows") + F.col("added")))


def stored_features(store: HS.HistoryStore, version: int, months=None) -> DataFrame:
    """A published feature table, or some of its months, with typed dates."""
    return store.read(version, months).select("station_id", F.to_date("date").alias("date"), "rainfall_mm", *FT.FEATURES)


def refresh_features(store: HS.HistoryStore, table: DataFrame, totals: DataFrame) -> DataFrame:
    """Bring the newest published feature table up to date with new daily totals.

    ``table`` is that version and ``totals`` has one row per station-day.  Only
    rows that a changed day reaches are computed again, and only their months are
    written.  Returns the new version, with ``recomputed`` for those rows; when no
    value changes, no version is written.
    """
    totals = checkpointed(totals.select("station_id", "date", "rainfall_mm"))
    held = table.select("station_id", "date", "rainfall_mm")
    changed = checkpointed(VR.changes(held.join(totals, ["station_id", "date"], "left_semi"), totals)
                           .select("station_id", "date", F.col("new_mm").alias("rainfall_mm")))
    reached = checkpointed(VR.reached_rows(H.upsert(held, changed), changed))
    months = [r[0] for r in reached.select(F.date_format("date", "yyyy-MM")).distinct().collect()]
    previous = int(store.latest().version)
    if months:
        rows = VR.with_rows_replaced(stored_features(store, previous, months), reached, "recomputed")
        store.write(rows, note="refreshed features", extra_columns=tuple(FT.FEATURES), months=months)
    return VR.with_rows_replaced(stored_features(store, int(store.latest().version)), reached, "recomputed").select(
        "station_id", "date", "rainfall_mm", *FT.FEATURES, "recomputed")


def train(spark: SparkSession, training_rows: DataFrame, model_path: str,
          features=FT.FEATURES, keep_classes=None) -> M.TrainedModel:
    """Fit the classifier and save it with its feature list and class codes."""
    trained = M.fit(training_rows, features, keep_classes)
    M.save(spark, trained, model_path)
    return trained


def choose_features(spark: SparkSession, training_rows: DataFrame, model_path: str) -> DataFrame:
    """Judge every choice of features on unseen months, then fit the best one on all rows and save it.

    Returns ``features``, ``test_rows``, ``log_loss`` and ``chosen`` per choice.  If
    no month can be judged, none is chosen and no model is saved.
    """
    rows = checkpointed(V.with_month(training_rows))
    scores = SE.feature_scores(rows)
    for names, _, _, chosen in scores:
        if chosen:
            train(spark, rows, model_path, names.split(","))
    return spark.createDataFrame(scores, "features string, test_rows bigint, log_loss double, chosen boolean")


def predict_current(spark: SparkSession, recent: DataFrame, model_path: str) -> DataFrame:
    """Score each station's newest day with the saved model; fail without history."""
    if recent.isEmpty():
        raise ValueError("no station has history to score")
    loaded = M.load(spark, model_path)
    latest = FT.latest_features(recent)
    return S.score(latest, loaded.linear)


def publish_report(spark: SparkSession, current: DataFrame, bars: DataFrame, path: str) -> DataFrame:
    """Build the status report, write it as a table and return what was written."""
    report = R.status_report(current, bars)
    report.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    if written.isEmpty():
        raise ValueError("no station has history to report")
    return written


def export_history(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Write the history as text files by month and read them back by header."""
    HS.export_csv(history, path)
    return HS.read_csv_export(spark, path)
