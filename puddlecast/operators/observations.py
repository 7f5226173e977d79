"""Hand-reported track observations and the training set.

An observation's time is a local wall time written ``M/d/yyyy H:mm:ss`` and
is never shifted; its calendar date is the join key to the daily history.
Only the exact labels map to class codes; other rows are quarantined with the
reason and the offending text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puddlecast.functions import parse as P
from puddlecast.functions.labels import CODES, label_to_code
from puddlecast.operators.features import FEATURES


class ParsedObservations(NamedTuple):
    rows: DataFrame  # obs_id, station_id, observed_at, date, label, target
    quarantine: DataFrame  # obs_id, station_id, reason, text


def distinct_observations(obs: DataFrame) -> DataFrame:
    """One row per obs_id (repeated rows are identical copies)."""
    return obs.dropDuplicates(["obs_id"])


def parse_observations(obs: DataFrame) -> ParsedObservations:
    o = (distinct_observations(obs)
         .withColumn("observed_at", P.parse_observed(F.col("observed")))
         .withColumn("target", label_to_code(F.col("state"))))
    reason = (F.when(F.col("observed_at").isNull(), F.lit("bad_time"))
              .when(F.col("state").isNull(), F.lit("null_state"))
              .when(F.col("target").isNull(), F.lit("unknown_label")))
    text = (F.when(F.col("observed_at").isNull(), F.col("observed"))
            .otherwise(F.col("state")))
    o = o.withColumn("reason", reason)
    rows = (o.where(F.col("reason").isNull())
            .select("obs_id", "station_id", "observed_at",
                    F.to_date("observed_at").alias("date"),
                    F.col("state").alias("label"), "target"))
    quarantine = (o.where(F.col("reason").isNotNull())
                  .select("obs_id", "station_id", "reason", text.alias("text")))
    return ParsedObservations(rows, quarantine)


def label_profile(obs: DataFrame) -> DataFrame:
    """Per exact state text (null included): observations and whether it is known."""
    return (distinct_observations(obs).groupBy("state")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("known", F.coalesce(F.col("state").isin(*CODES), F.lit(False))))


def training_set(features: DataFrame, observations: DataFrame,
                 feature_cols=FEATURES) -> DataFrame:
    """Observations joined to their station-day's features (computed beforehand)."""
    f = features.select("station_id", "date", *feature_cols)
    return (observations.select("obs_id", "station_id", "date", "target")
            .join(f, ["station_id", "date"], "inner")
            .select("obs_id", "station_id", "date", *feature_cols, "target"))


def unmatched_observations(observations: DataFrame, history: DataFrame,
                           measures: DataFrame) -> DataFrame:
    """Valid observations without a history row for their station and date, and why."""
    days = history.select("station_id", "date")
    unmatched = observations.join(days, ["station_id", "date"], "left_anti")
    rain = (measures.where(F.col("parameter") == "rainfall")
            .select("station_id").distinct().withColumn("has_rain", F.lit(True)))
    stored = history.select("station_id").distinct().withColumn("has_history", F.lit(True))
    reason = (F.when(F.col("has_rain").isNull(), F.lit("no_rain_measure"))
              .when(F.col("has_history").isNull(), F.lit("no_history"))
              .otherwise(F.lit("no_day")))
    return (unmatched.join(rain, "station_id", "left").join(stored, "station_id", "left")
            .select("obs_id", "station_id", "date", reason.alias("reason")))
