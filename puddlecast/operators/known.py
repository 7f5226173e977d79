"""What the daily history held at any past moment.

A stored row is known from when it was written, a refresh unit's totals from
when its last pull landed.  Each version of a station-day then has a span of time
in which it was the newest one known, so the history of every past moment can be
read from one table of spans instead of being replayed for each moment.

Features need only a station's newest seven days.  A day stops mattering once
seven later ones are known, so each version is looked up for a few days only, and
a moment finds its rows by an equal station and calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from puddlecast.operators import features as FT
from puddlecast.operators import scoring as S
from puddlecast.operators.history import INCOMING, STORED, with_parsed_date

DAY = ["station_id", "date"]


def known_spans(raw_history: DataFrame, totals: DataFrame, pulls: DataFrame, by_day: bool = False) -> DataFrame:
    """The versions of each station-day: value, ``known_from`` and ``known_until`` (null: still the newest).

    ``raw_history`` are the stored rows as written, ``totals`` the unit daily
    totals of ``pulls``.  Versions win as in a replay of all runs: any unit over
    stored rows, then the newer one.  With ``by_day`` the spans are dates, and a
    version that did not last to the end of its day is left out.
    """
    known = lambda at: F.to_date(at) if by_day else F.col(at)
    rank = lambda side, at, run: F.struct(F.lit(side).alias("side"), F.col(at).alias("at"), run.alias("run_id"),
                                          "rainfall_mm").alias("version")
    stored = (with_parsed_date(raw_history).where(F.col("date").isNotNull())
              .select(*DAY, known("written_at").alias("known_from"),
                      rank(STORED, "written_at", F.lit(None).cast("bigint"))))
    landed = pulls.groupBy("run_id", "station_id").agg(F.max("landed_at").alias("landed_at"))
    units = (totals.join(landed, ["run_id", "station_id"])
             .select(*DAY, known("landed_at").alias("known_from"), rank(INCOMING, "pulled_at", F.col("run_id"))))
    newest = stored.unionByName(units).groupBy(*DAY, "known_from").agg(F.max("version").alias("version"))
    order = Window.partitionBy(*DAY).orderBy("known_from")
    before = F.max("version").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (newest.withColumn("before", before).where(F.col("before").isNull() | (F.col("version") > F.col("before")))
            .select(*DAY, F.col("version.rainfall_mm").alias("rainfall_mm"), "known_from",
                    F.lead("known_from").over(order).alias("known_until")))


def final_history(spans: DataFrame) -> DataFrame:
    """The history when everything has been written and has landed."""
    return spans.where(F.col("known_until").isNull()).select(*DAY, "rainfall_mm")


def among_newest(spans: DataFrame, rows: int = max(FT.WINDOW_SIZES)) -> DataFrame:
    """The spans cut to when their day could be one of the ``rows`` newest known days of its station.

    By the time the ``rows`` days after it are all known, a day is none of them.
    """
    later = Window.partitionBy("station_id").orderBy("date").rowsBetween(1, rows)
    passed = F.when(F.count("*").over(later) == rows, F.max("first").over(later)).alias("passed")
    days = spans.groupBy(*DAY).agg(F.min("known_from").alias("first")).select(*DAY, passed)
    return (spans.join(days, DAY).where(F.col("passed").isNull() | (F.col("known_from") < F.col("passed")))
            .withColumn("known_until", F.least("known_until", "passed")).drop("passed"))


def newest_with_features(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key, the newest of the known days with its trailing sums."""
    later = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    return (FT.add_rolling_features(rows, keys=keys).withColumn("later", later)
            .where(F.col("later").isNull()).drop("later"))


def published_conditions(spans: DataFrame, first: Column, last: Column, model: S.LinearModel) -> DataFrame:
    """The condition that each station's report showed on every day from ``first`` to ``last``.

    ``spans`` are those of :func:`known_spans` by day.  A report shows the newest
    day known when its day ends.  ``overturned`` says whether that day's class is
    another one now that everything has landed.
    """
    shown = F.sequence(F.greatest("known_from", first), F.least(F.date_sub("known_until", 1), last))
    known = (among_newest(spans).where(F.greatest("known_from", first) <= F.least(F.date_sub("known_until", 1), last))
             .select(F.explode(shown).alias("published_on"), *DAY, "rainfall_mm"))
    reports = S.score(newest_with_features(known, "station_id", "published_on"), model)
    final = S.score(FT.add_rolling_features(final_history(spans)), model).select(
        *DAY, F.col("rain_7d").alias("final_rain_7d"), F.col("prediction").alias("final_prediction"))
    return (reports.join(final, DAY)
            .select("published_on", *DAY, "rain_1d", "rain_3d", "rain_7d", "prediction", "prediction_label",
                    "final_rain_7d", "final_prediction",
                    (~F.col("prediction").eqNullSafe(F.col("final_prediction"))).alias("overturned")))


def features_as_known(spans: DataFrame, observations: DataFrame, last: Column) -> DataFrame:
    """Each observation with the newest day known when it was made, and that day's features.

    ``spans`` are those of :func:`known_spans` by time, and ``last`` is the day of
    the latest of them; later observations see what was known then.  An
    observation of a station without known days is left out.
    """
    days = F.sequence(F.to_date("known_from"), F.least(F.to_date("known_until"), last))
    known = among_newest(spans).withColumn("day", F.explode(days))
    made = observations.select("obs_id", "station_id", "observed_at", "target",
                               F.least(F.to_date("observed_at"), last).alias("day"))
    seen = (made.join(known, ["station_id", "day"])
            .where((F.col("known_from") <= F.col("observed_at"))
                   & (F.col("known_until").isNull() | (F.col("observed_at") < F.col("known_until")))))
    return newest_with_features(seen, "obs_id").select(
        "obs_id", "station_id", "observed_at", F.col("date").alias("known_date"), *FT.FEATURES, "target")
