"""Named batch queries over a folder of gauge-network tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected.  Parameters carry
the documented defaults (model ``fixed-a``, the newest run, the five default
features) and can be overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from puddlecast.operators import daily as D
from puddlecast.operators import diagnostics as DG
from puddlecast.operators import features as FT
from puddlecast.operators import history as H
from puddlecast.operators import known as K
from puddlecast.operators import model as M
from puddlecast.operators import neighbours as NB
from puddlecast.operators import observations as O
from puddlecast.operators import pulls as PL
from puddlecast.operators import report as R
from puddlecast.operators import scoring as S
from puddlecast.operators import selection as SE
from puddlecast.operators import summaries as SM
from puddlecast.operators import validation as V
from puddlecast.operators import versions as VR
from puddlecast.plans import jobs as J
from puddlecast.session import checkpointed, scratch_path
from puddlecast.sources import gauge_service as GS
from puddlecast.sources import history_store as HS
from puddlecast.sources import responses as RS
from puddlecast.sources.tables import Tables

DEFAULT_MODEL = "fixed-a"
FEATURE_COLUMNS = ["rain_1d", "rain_2d", "rain_3d", "rain_5d", "rain_7d"]


# ---------------------------------------------------------------- history

def stored_history(spark: SparkSession, data_dir: str) -> H.LoadedHistory:
    return H.load_history(spark, Tables(spark, data_dir).path("daily_history"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history, one row per station-day (tolerant read)."""
    return stored_history(spark, data_dir).rows


def load_history_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows dropped by the tolerant read because their date is invalid."""
    return stored_history(spark, data_dir).bad_dates


def load_history_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history for training and scoring; absent or empty is an error."""
    return H.load_history_strict(spark, Tables(spark, data_dir).path("daily_history"))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored station-day with its five trailing sums."""
    return FT.add_rolling_features(load_history(spark, data_dir))


def _newest(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    return FT.newest_days_raw(Tables(spark, data_dir).daily_history, k)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's newest stored day with its trailing features."""
    return FT.latest_features(_newest(spark, data_dir, max(FT.WINDOW_SIZES)))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing calendar days inside each station's stored history."""
    return H.history_gaps(load_history(spark, data_dir))


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's seven newest days scaled to the wettest of them."""
    return FT.recent_bars(_newest(spark, data_dir, 7))


def daily_rain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station approximate median and 90th percentile of daily totals."""
    return FT.daily_quantiles(load_history(spark, data_dir))


def period_rain_quantiles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """How wet a day gets in each basin over any span of months, from summaries stored at ``path``."""
    path = path or scratch_path(spark, "rain-summaries")
    SM.monthly_summaries(load_history(spark, data_dir), Tables(spark, data_dir).gauge_stations).write.parquet(path)
    return SM.span_quantiles(spark.read.parquet(path))


def compare_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's daily rain against its nearest neighbours', so that blocked gauges stand out."""
    history = load_history(spark, data_dir)
    stations = checkpointed(NB.located(Tables(spark, data_dir).gauge_stations, history))
    return NB.compare_neighbours(history, checkpointed(NB.nearest(stations)))


# ---------------------------------------------------------------- scoring

def fixed_model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> S.LinearModel:
    return S.load_fixed_model(Tables(spark, data_dir).condition_weights, model_id)


def score_history(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Every stored station-day scored with a fixed linear model."""
    model = fixed_model(spark, data_dir, model_id)
    feats = rolling_features(spark, data_dir)
    return (S.score(feats, model)
            .select("station_id", "date", *FEATURE_COLUMNS, "prediction", "prediction_label"))


def current_condition_fixed(spark: SparkSession, data_dir: str,
                            model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Each station's newest stored day scored with a fixed linear model."""
    model = fixed_model(spark, data_dir, model_id)
    return (S.score(latest_features(spark, data_dir), model)
            .select("station_id", "date", "prediction", "prediction_label", *FEATURE_COLUMNS))


# ---------------------------------------------------------------- pulls and readings

def _pull_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return PL.pull_checks(t.gauge_pulls, PL.pull_day_stats(t.gauge_readings))


def refresh_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pull's requested window from its mode, look-back and dates."""
    return (PL.with_window(Tables(spark, data_dir).gauge_pulls)
            .select("pull_id", "mode_ok", "window_start", "window_end", "day_count"))


def unit_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per used refresh unit and UTC day, the total of its counting readings."""
    t = Tables(spark, data_dir)
    return D.unit_daily_totals(t.gauge_pulls, t.gauge_readings)


def rejected_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pull a refresh rejects, with the first reason."""
    return PL.rejected_pulls(_pull_checks(spark, data_dir))


def keep_last_pull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station-day, the total of the newest unit."""
    return D.keep_last_unit(unit_daily_totals(spark, data_dir))


def upsert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed daily totals upserted into the stored history."""
    return H.upsert(load_history(spark, data_dir), keep_last_pull(spark, data_dir))


def replay_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed run applied over the stored history, newest unit winning."""
    return H.upsert(load_history(spark, data_dir), unit_daily_totals(spark, data_dir))


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, days an upsert of all landed totals adds and updates."""
    return H.upsert_changes(load_history(spark, data_dir), keep_last_pull(spark, data_dir))


def overlap_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days both stored and landed, with both values."""
    return H.overlap(load_history(spark, data_dir), keep_last_pull(spark, data_dir))


def refresh_history(spark: SparkSession, data_dir: str, run_id: int | None = None,
                    store_root: str | None = None) -> DataFrame:
    """One run's landed pulls merged into the stored history, published as a version.

    ``run_id`` defaults to the newest run; the store defaults to a fresh
    folder under the session's checkpoint location.
    """
    t = Tables(spark, data_dir)
    if run_id is None:
        run_id = newest_run(spark, data_dir)
    store = HS.HistoryStore(spark, store_root or scratch_path(spark, "history"))
    return J.refresh(spark, load_history(spark, data_dir), t.gauge_pulls, t.gauge_readings,
                     store, run_id).merged


def newest_run(spark: SparkSession, data_dir: str) -> int:
    """The refresh run with the largest id."""
    row = Tables(spark, data_dir).gauge_pulls.agg(F.max("run_id")).collect()[0]
    if row[0] is None:
        raise ValueError("no refresh run has landed")
    return int(row[0])


def replay_all_runs_published(spark: SparkSession, data_dir: str,
                              store_root: str | None = None) -> DataFrame:
    """Every landed run applied in recency order, published as one history version."""
    t = Tables(spark, data_dir)
    store = HS.HistoryStore(spark, store_root or scratch_path(spark, "history"))
    return J.refresh(spark, load_history(spark, data_dir), t.gauge_pulls, t.gauge_readings,
                     store).merged


def refresh_run_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per refresh unit, the days it added, replaced and changed; written under ``root`` with the rejected pulls."""
    t = Tables(spark, data_dir)
    day_stats = checkpointed(PL.pull_day_stats(t.gauge_readings))
    checks = PL.pull_checks(t.gauge_pulls, day_stats)
    log = H.refresh_log(load_history(spark, data_dir), D.unit_totals(t.gauge_pulls, day_stats), checks)
    root = root or scratch_path(spark, "refresh-log")
    PL.rejected_pulls(checks).write.parquet(f"{root}/rejected")
    log.write.parquet(f"{root}/log")
    return spark.read.schema(log.schema).parquet(f"{root}/log")


def history_month_rewrite(spark: SparkSession, data_dir: str, as_of: str = "2025-11-02",
                          store_root: str | None = None) -> DataFrame:
    """The months of a history version that one day's runs refreshed, rewriting only the months they touch."""
    store = HS.HistoryStore(spark, store_root or scratch_path(spark, "history"))
    store.write(load_history(spark, data_dir), note="stored history")
    done = J.refresh(spark, None, *_pulls_of_day(spark, data_dir, as_of), store)
    return H.month_summary(done.merged, done.totals)


def _pulls_of_day(spark: SparkSession, data_dir: str, as_of: str) -> tuple[DataFrame, DataFrame]:
    """All pulls of the units that have one for this day, and their readings."""
    t = Tables(spark, data_dir)
    units = t.gauge_pulls.where(F.col("as_of") == F.lit(as_of).cast("date")).select("run_id", "station_id").distinct()
    pulls = t.gauge_pulls.join(units, ["run_id", "station_id"], "left_semi")
    return pulls, t.gauge_readings.join(pulls.select("pull_id"), "pull_id", "left_semi")


def history_version_changes(spark: SparkSession, data_dir: str, old: str = "2025-11-16", new: str = "2025-12-14",
                            store_root: str | None = None) -> DataFrame:
    """The station-days that were added, changed or removed between the versions of two days.

    The version of a day holds all units whose pulls are for that day or earlier.
    The later version is written only in the months that the units in between touch.
    """
    dates = sorted([old, new])
    store = HS.HistoryStore(spark, store_root or scratch_path(spark, "history"))
    units = Tables(spark, data_dir).gauge_pulls.groupBy("run_id", "station_id").agg(F.max("as_of").alias("as_of"))
    totals = checkpointed(unit_daily_totals(spark, data_dir).join(units, ["run_id", "station_id"]))
    stored = load_history(spark, data_dir)
    upto = [totals.where(F.col("as_of") <= F.lit(d).cast("date")) for d in dates]
    versions = {dates[0]: store.write(H.upsert(stored, upto[0]), note=f"as of {dates[0]}", digest=True)}
    between = upto[1].where(F.col("as_of") > F.lit(dates[0]).cast("date"))
    months = [r[0] for r in between.select(F.date_format("date", "yyyy-MM")).distinct().collect()]
    if months:
        versions[dates[1]] = store.write(H.upsert(stored, upto[1]), note=f"as of {dates[1]}", digest=True, months=months)
    return VR.version_changes(store, versions[old if old in versions else dates[0]], versions.get(new, versions[dates[0]]))


def retire_history_versions(spark: SparkSession, data_dir: str, keep: int = 7) -> DataFrame:
    """The copies of each month that one version a day would write, and which of them no kept version needs."""
    pulls = Tables(spark, data_dir).gauge_pulls
    days = pulls.select("as_of").distinct().select(
        "as_of", F.row_number().over(Window.orderBy("as_of")).alias("version"))
    versions = checkpointed(days)
    units = pulls.select("run_id", "station_id", "as_of").distinct().join(versions, "as_of")
    batches = unit_daily_totals(spark, data_dir).join(units, ["run_id", "station_id"]).select(
        "station_id", "date", "version").distinct()
    return VR.month_copies(load_history(spark, data_dir), batches, versions.count(), keep)


def refresh_feature_table(spark: SparkSession, data_dir: str, as_of: str = "2025-11-02",
                          store_root: str | None = None) -> DataFrame:
    """The stored feature table after one day's refreshes, recomputed only where changed days reach."""
    store = HS.HistoryStore(spark, store_root or scratch_path(spark, "features"))
    history = load_history(spark, data_dir)
    table = J.stored_features(store, store.write(FT.add_rolling_features(history), note="stored features",
                                                 extra_columns=tuple(FEATURE_COLUMNS)))
    pulls, readings = _pulls_of_day(spark, data_dir, as_of)
    return J.refresh_features(store, table, D.keep_last_unit(D.unit_daily_totals(pulls, readings)))


def plan_repulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges to pull again, where a refresh was rejected and no later one supplied the days."""
    t = Tables(spark, data_dir)
    day_stats = checkpointed(PL.pull_day_stats(t.gauge_readings))
    return DG.repull_ranges(PL.pull_checks(t.gauge_pulls, day_stats), DG.available_range(t.gauge_measures, day_stats),
                            D.unit_totals(t.gauge_pulls, day_stats))


def refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's ten newest merged days, newest first."""
    return FT.newest_days(replay_all_runs(spark, data_dir), 10).select(
        "station_id", "rank", "date", "rainfall_mm")


def export_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The merged history written as CSV by month, read back by header name."""
    return J.export_history(spark, replay_all_runs(spark, data_dir),
                            path or scratch_path(spark, "export"))


def refresh_and_score(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                      store_root: str | None = None) -> DataFrame:
    """Merge every landed run, publish the history, score each station's newest day."""
    root = store_root or scratch_path(spark, "daily-job")
    merged = replay_all_runs_published(spark, data_dir, f"{root}/history")
    model = fixed_model(spark, data_dir, model_id)
    current = (S.score(FT.latest_features(FT.newest_days(merged, max(FT.WINDOW_SIZES))), model)
               .select("station_id", "date", "prediction", "prediction_label", *FEATURE_COLUMNS))
    current.write.mode("errorifexists").parquet(f"{root}/conditions")
    return spark.read.parquet(f"{root}/conditions")


# ---------------------------------------------------------------- readings diagnostics

def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings with a well-formed time and a value, NaN kept."""
    return DG.valid_readings(Tables(spark, data_dir).gauge_readings)


def parse_reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, how the landed value texts parse."""
    return DG.reading_value_profile(Tables(spark, data_dir).gauge_readings)


def parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings whose time text is malformed (their pull is rejected)."""
    return DG.malformed_times(Tables(spark, data_dir).gauge_readings)


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of accepted pulls, all of a station's measures."""
    t = Tables(spark, data_dir)
    return DG.station_readings(t.gauge_pulls, t.gauge_readings, _pull_checks(spark, data_dir))


def window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pull: landed rows inside, outside and without a day."""
    t = Tables(spark, data_dir)
    return DG.window_counts(t.gauge_pulls, PL.pull_day_stats(t.gauge_readings))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pull: repeated items and disagreeing repeats."""
    return DG.duplicate_readings(Tables(spark, data_dir).gauge_readings)


def truncated_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pulls whose page reached the item limit."""
    return DG.truncated_pulls(_pull_checks(spark, data_dir))


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pulls that landed after a newer pull of the same measure."""
    return DG.late_landings(Tables(spark, data_dir).gauge_pulls)


def available_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rainfall measure's earliest and latest reading date."""
    t = Tables(spark, data_dir)
    return DG.available_range(t.gauge_measures, PL.pull_day_stats(t.gauge_readings))


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty pulls: did the window start before or end after the measure's range?"""
    t = Tables(spark, data_dir)
    return DG.coverage_check(t.gauge_pulls, checkpointed(PL.pull_day_stats(t.gauge_readings)))


def approx_reading_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, an estimate of distinct reading instants."""
    return DG.approx_instants(Tables(spark, data_dir).gauge_readings)


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: pull span, runs and unit-total span."""
    return DG.station_activity(Tables(spark, data_dir).gauge_pulls, unit_daily_totals(spark, data_dir))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days whose total changed between refresh units."""
    return DG.correction_audit(unit_daily_totals(spark, data_dir))


def double_measure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-days summed over several rainfall measures, with each share.

    The checks and the per-measure totals need different columns of the
    per-pull-day statistics, so they are checkpointed once and the readings
    are scanned once.
    """
    t = Tables(spark, data_dir)
    day_stats = checkpointed(PL.pull_day_stats(t.gauge_readings))
    checks = PL.pull_checks(t.gauge_pulls, day_stats)
    return DG.double_measure_days(D.measure_day_totals(day_stats, checks))


def pull_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: pulls attempted, flagged and accepted."""
    return DG.pull_status_summary(_pull_checks(spark, data_dir))


def measure_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid pull's readings request address and its station listing."""
    return DG.measure_urls(Tables(spark, data_dir).gauge_pulls)


def stations_without_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued stations with no rainfall measure."""
    t = Tables(spark, data_dir)
    return DG.stations_without_measures(t.gauge_stations, t.gauge_measures)


# ---------------------------------------------------------------- observations and training

def _observations(spark: SparkSession, data_dir: str) -> O.ParsedObservations:
    return O.parse_observations(Tables(spark, data_dir).track_observations)


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated, coded observations (unreadable or unknown rows quarantined)."""
    return _observations(spark, data_dir).rows


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations set aside, with the reason and the offending text."""
    return _observations(spark, data_dir).quarantine


def observation_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw state text: observations and whether the label is known."""
    return O.label_profile(Tables(spark, data_dir).track_observations)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations joined to their station-day's trailing features."""
    return O.training_set(rolling_features(spark, data_dir), parse_observations(spark, data_dir))


def unmatched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid observations without a history row, and why."""
    t = Tables(spark, data_dir)
    return O.unmatched_observations(parse_observations(spark, data_dir),
                                    load_history(spark, data_dir), t.gauge_measures)


def feature_vectors(spark: SparkSession, data_dir: str, features=FEATURE_COLUMNS) -> DataFrame:
    """Each training row's features as one ordered array; a null feature fails."""
    rows = M.require_no_null_features(training_set(spark, data_dir), features)
    return rows.select("obs_id", F.array(*[F.col(f) for f in features]).alias("features"), "target")


def observation_confusion_fixed(spark: SparkSession, data_dir: str,
                                model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Observed state against the fixed model's class, as counts."""
    scored = S.score(training_set(spark, data_dir), fixed_model(spark, data_dir, model_id))
    return scored.groupBy("target", "prediction").agg(F.count(F.lit(1)).alias("n"))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, what each refresh stage handled.

    The checks, the counting days and the unit totals all come from the
    per-pull-day statistics, each needing other columns of them, so Spark
    could not share one scan.  The statistics (far smaller than the readings)
    are checkpointed once, and the readings are scanned once.
    """
    t = Tables(spark, data_dir)
    day_stats = checkpointed(PL.pull_day_stats(t.gauge_readings))
    checks = PL.pull_checks(t.gauge_pulls, day_stats)
    counting = D.counting_pull_days(day_stats, checks)
    totals = D.unit_totals(t.gauge_pulls, day_stats)
    zero = F.lit(0).cast("bigint")
    names = ["rain_measures", "pulls", "accepted_pulls", "readings", "counting",
             "unit_days", "stored_days", "training_rows"]

    def part(df: DataFrame, **vals) -> DataFrame:
        return df.select("station_id", *[(vals[n] if n in vals else zero).cast("bigint").alias(n)
                                          for n in names])
    one = F.lit(1)
    parts = [
        part(t.gauge_measures.where(F.col("parameter") == "rainfall"), rain_measures=one),
        part(t.gauge_measures.select("station_id")),
        part(checks, pulls=one, accepted_pulls=F.col("accepted").cast("int"), readings=F.col("rows")),
        part(counting, counting=F.col("valid")),
        part(totals, unit_days=one),
        part(t.daily_history.select("station_id")),
        part(load_history(spark, data_dir), stored_days=one),
        part(training_set(spark, data_dir), training_rows=one),
    ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("station_id").agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def trained_model(spark: SparkSession, data_dir: str, features=FEATURE_COLUMNS,
                  keep_classes=None, model_path: str | None = None) -> M.TrainedModel:
    return J.train(spark, training_set(spark, data_dir),
                   model_path or scratch_path(spark, "model"), features, keep_classes)


def train_condition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the shared classifier, save it, and return its coefficient table."""
    return M.coefficient_table(spark, trained_model(spark, data_dir).linear)


def fit_missing_classes(spark: SparkSession, data_dir: str, keep_classes=(0, 2)) -> DataFrame:
    """Fit only on training rows of the kept classes (binary when two remain)."""
    return M.coefficient_table(spark, trained_model(spark, data_dir, keep_classes=keep_classes).linear)


def train_custom_features(spark: SparkSession, data_dir: str,
                          features=("rain_1d", "rain_3d", "rain_7d")) -> DataFrame:
    """Fit on a chosen subset of the trailing features; the list is saved with it."""
    return M.coefficient_table(spark, trained_model(spark, data_dir, features=features).linear)


def predict_trained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored station-day scored with the trained classifier."""
    path = scratch_path(spark, "model")
    trained_model(spark, data_dir, model_path=path)
    loaded = M.load(spark, path)
    return (S.score(rolling_features(spark, data_dir), loaded.linear)
            .select("station_id", "date", *FEATURE_COLUMNS, "prediction", "prediction_label"))


def predict_current_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's newest day scored with the saved trained classifier."""
    path = scratch_path(spark, "model")
    trained_model(spark, data_dir, model_path=path)
    recent = _newest(spark, data_dir, max(FT.WINDOW_SIZES))
    return (J.predict_current(spark, recent, path)
            .select("station_id", "date", "prediction", "prediction_label", *FEATURE_COLUMNS))


def drying_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each station's track is next dry if no more rain falls, by the saved trained classifier."""
    path = scratch_path(spark, "model")
    trained_model(spark, data_dir, model_path=path)
    longest = max(FT.WINDOW_SIZES)
    ahead = FT.dry_days_ahead(_newest(spark, data_dir, longest), longest)
    return S.drying_outlook(ahead, M.load(spark, path).linear)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows where the saved-and-loaded model scores differently (none expected)."""
    path = scratch_path(spark, "model")
    trained = trained_model(spark, data_dir, model_path=path)
    loaded = M.load(spark, path)
    feats = rolling_features(spark, data_dir)
    before = S.score(feats, trained.linear).select("station_id", "date", F.col("prediction").alias("before"))
    after = S.score(feats, loaded.linear).select("station_id", "date", F.col("prediction").alias("after"))
    return (before.join(after, ["station_id", "date"], "full")
            .where(~F.col("before").eqNullSafe(F.col("after"))))


def evaluate_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the trained classifier reproduces its training targets."""
    trained = trained_model(spark, data_dir)
    return M.evaluate(S.score(training_set(spark, data_dir), trained.linear))


def forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the classifier does on each month when it is fitted on the months before."""
    return V.forward_validation(checkpointed(training_set(spark, data_dir)))


def choose_features(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How well each choice of features predicts unseen months; the best one's model is saved at ``model_path``."""
    return J.choose_features(spark, training_set(spark, data_dir), model_path or scratch_path(spark, "model"))


# ---------------------------------------------------------------- what was known when

def _known_spans(spark: SparkSession, data_dir: str, by_day: bool) -> DataFrame:
    t = Tables(spark, data_dir)
    return checkpointed(K.known_spans(t.daily_history, unit_daily_totals(spark, data_dir), t.gauge_pulls, by_day))


def published_conditions(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """The condition each station's report showed on every past day, and whether later data overturned it."""
    landed = F.to_date("landed_at")
    first, last = Tables(spark, data_dir).gauge_pulls.agg(F.min(landed), F.max(landed)).first()
    return K.published_conditions(_known_spans(spark, data_dir, by_day=True), F.lit(first).cast("date"),
                                  F.lit(last).cast("date"), fixed_model(spark, data_dir, model_id))


def training_set_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation with the features that were known when it was made."""
    spans = _known_spans(spark, data_dir, by_day=False)
    last = spans.agg(F.to_date(F.max("known_from"))).first()[0]
    return K.features_as_known(spans, parse_observations(spark, data_dir), F.lit(last).cast("date"))


# ---------------------------------------------------------------- report

def decode_condition(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Scored history days with labels, colours and descriptions."""
    return (R.decode_condition(score_history(spark, data_dir, model_id))
            .select("station_id", "date", "prediction", "prediction_label", "colour", "description"))


def condition_counts(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Stations per basin and current condition."""
    current = current_condition_fixed(spark, data_dir, model_id)
    stations = Tables(spark, data_dir).gauge_stations.select("station_id", "basin")
    return (current.join(stations, "station_id", "left")
            .groupBy("basin", "prediction_label")
            .agg(F.count(F.lit(1)).alias("stations"), F.max("date").alias("newest")))


def status_report(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                  path: str | None = None) -> DataFrame:
    """The per-station status report, written as a table and read back."""
    current = current_condition_fixed(spark, data_dir, model_id)
    if current.isEmpty():
        raise ValueError("no station has history to report")
    return J.publish_report(spark, current, recent_bars(spark, data_dir),
                            path or scratch_path(spark, "report"))


def report_display_text(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """The status report's numbers rendered as display text."""
    current = current_condition_fixed(spark, data_dir, model_id)
    return R.display_text(R.status_report(current, recent_bars(spark, data_dir)))


# ---------------------------------------------------------------- raw responses

def ingest_api_pages(spark: SparkSession, data_dir: str, landed_root: str | None = None) -> DataFrame:
    """Readings responses flattened to one row per item, written with their quarantine under ``landed_root``."""
    parsed = RS.readings_items(Tables(spark, data_dir).api_responses)
    return RS.landed_items(RS.write_parsed(parsed, landed_root or scratch_path(spark, "landed")))


def api_page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings responses that cannot be read, with the reason."""
    return RS.readings_items(Tables(spark, data_dir).api_responses).quarantine


def discover_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's rainfall measures from the landed listings."""
    return RS.measure_listings(Tables(spark, data_dir).api_responses)


def refresh_from_pages(spark: SparkSession, data_dir: str, store_root: str | None = None,
                       landed_root: str | None = None) -> DataFrame:
    """The stored history refreshed from raw, not yet flattened responses.

    Their readings and quarantine are written under ``landed_root``.
    """
    t = Tables(spark, data_dir)
    parsed = RS.write_parsed(RS.readings_items(t.api_responses), landed_root or scratch_path(spark, "landed"))
    responses = (RS.with_body_check(t.api_responses.where(F.col("kind") == RS.READINGS))
                 .where(F.col("pull_id").isNotNull())
                 .groupBy("pull_id").agg(F.min(F.col("reason").isNull()).alias("usable")))
    pulls = t.gauge_pulls.join(responses, "pull_id")
    items = parsed.items.select("pull_id", "measure_id", "date_time",
                                F.col("value_text").alias("value"), "reading_uri")
    totals = D.unit_totals(pulls, PL.pull_day_stats(items), usable="usable")
    merged = H.upsert(load_history(spark, data_dir), totals)
    store = HS.HistoryStore(spark, store_root or scratch_path(spark, "history"))
    version = store.write(merged, note="refresh from raw responses")
    return H.conform_history(store.read(version)).rows


# ---------------------------------------------------------------- connector planning

def plan_backfill_chunks(spark: SparkSession, data_dir: str, start: str = "2025-09-01",
                         end: str = "2025-12-31", limit: int = 10000) -> DataFrame:
    """Date chunks per rainfall measure so no page can reach the item limit."""
    measures = Tables(spark, data_dir).gauge_measures
    return GS.backfill_chunks(measures, start, end, limit)


def fetch_landed_service(spark: SparkSession, data_dir: str, start: str = "2025-12-14", end: str = "2025-12-31",
                         limit: int = 10000, root: str | None = None) -> DataFrame:
    """All stations' rainfall readings, fetched from the landed copy of the gauge service."""
    t = Tables(spark, data_dir)
    return GS.fetch_readings(t.gauge_stations, t.gauge_measures, GS.from_pages(t.service_pages),
                             root or scratch_path(spark, "fetched"), start, end, limit).readings


def catch_up_history(spark: SparkSession, data_dir: str, start: str = "2025-12-14", end: str = "2025-12-31",
                     limit: int = 10000, root: str | None = None) -> DataFrame:
    """The stored history with its missing days fetched from the gauge service, published as a version."""
    t = Tables(spark, data_dir)
    root = root or scratch_path(spark, "catch-up")
    done = GS.catch_up(t.gauge_stations, t.gauge_measures, load_history(spark, data_dir), GS.from_pages(t.service_pages),
                       f"{root}/fetch", start, end, limit)
    store = HS.HistoryStore(spark, f"{root}/history")
    version = store.write(done.history, note=f"caught up from {start} to {end}", extra_columns=("fetched",))
    return store.read(version).select("station_id", F.to_date("date").alias("date"), "rainfall_mm", "fetched")
