"""Trailing-window rainfall features and per-station recent days.

``rain_Nd`` sums ``rainfall_mm`` over a station's current history row and up
to N-1 rows before it.  The frame counts rows, not calendar days, so it
reaches back across missing days, and nulls are skipped (an all-null frame is
null).  All five sums share one window, hence one sort per station.

For the newest day only the last seven rows of a station matter.  The
``newest_days`` helper therefore ranks dates first: Spark plans a
``dense_rank() <= k`` filter as a partial group limit before the shuffle, so
only a handful of rows per station and map task cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puddlecast.operators.history import with_parsed_date

# Trailing window sizes, in history rows, of the default features.
WINDOW_SIZES = (1, 2, 3, 5, 7)
FEATURES = [f"rain_{n}d" for n in WINDOW_SIZES]


def feature_name(n: int) -> str:
    return f"rain_{n}d"


def add_rolling_features(history: DataFrame, sizes=WINDOW_SIZES,
                         keys=("station_id",)) -> DataFrame:
    """Add one trailing sum per window size to every history row."""
    w = Window.partitionBy(*keys).orderBy("date")
    return history.withColumns({
        feature_name(n): F.sum("rainfall_mm").over(w.rowsBetween(1 - n, 0))
        for n in sizes
    })


def newest_days_raw(raw_history: DataFrame, k: int) -> DataFrame:
    """The stored history's k newest station-days, deduplicated, with ``rank``.

    Works on raw stored rows: valid dates are ranked per station with
    ``dense_rank`` (copies of one day share a rank) before the copies are
    collapsed, so the shuffle carries at most k dates per station and task.
    """
    parsed = with_parsed_date(raw_history).where(F.col("date").isNotNull())
    return newest_days(parsed, k, already_unique=False)


def newest_days(history: DataFrame, k: int, already_unique: bool = True) -> DataFrame:
    """The k newest rows of each station with ``rank`` 1 for the newest."""
    w = Window.partitionBy("station_id").orderBy(F.col("date").desc())
    top = history.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= k)
    if not already_unique:
        winner = F.max(F.struct("written_at", "rainfall_mm"))
        top = (top.groupBy("station_id", "date", "rank").agg(winner.alias("_w"))
               .select("station_id", "date", "rank", F.col("_w.rainfall_mm").alias("rainfall_mm")))
    return top.select("station_id", "date", "rainfall_mm", F.col("rank").cast("int"))


def latest_features(recent: DataFrame, sizes=WINDOW_SIZES) -> DataFrame:
    """Each station's newest row with its features, from its newest rows.

    ``recent`` must hold at least the station's ``max(sizes)`` newest rows
    (see :func:`newest_days`); the features then equal those over the whole
    history.
    """
    feats = add_rolling_features(recent.select("station_id", "date", "rainfall_mm"), sizes)
    names = [feature_name(n) for n in sizes]
    newest = F.max_by(F.struct("date", "rainfall_mm", *names), "date")
    return (feats.groupBy("station_id").agg(newest.alias("_n"))
            .select("station_id", "_n.*"))


def dry_days_ahead(recent: DataFrame, days: int, sizes=WINDOW_SIZES) -> DataFrame:
    """The features of each station's newest day, and of 1 to ``days`` days after it if none has rain.

    ``recent`` is as for :func:`latest_features`, with ``rank``.  Returns
    ``station_id``, ``date``, the newest day, ``ahead`` and the features.
    """
    ahead = F.when(F.col("rank") == 1, F.sequence(F.lit(0), F.lit(days))).otherwise(F.array(F.lit(0)))
    rows = recent.select("station_id", "rank", F.col("date").alias("newest"), "rainfall_mm", F.explode(ahead).alias("ahead"))
    rows = rows.select("station_id", "rank", "newest", "ahead", F.date_add("newest", F.col("ahead")).alias("date"),
                       F.when(F.col("ahead") == 0, F.col("rainfall_mm")).otherwise(F.lit(0.0)).alias("rainfall_mm"))
    return (add_rolling_features(rows, sizes).where(F.col("rank") == 1)
            .select("station_id", F.col("newest").alias("date"), "ahead", *[feature_name(n) for n in sizes]))


def recent_bars(recent: DataFrame) -> DataFrame:
    """Scale each recent day as a percentage of the wettest of them.

    ``pct`` is 0 when the maximum is 0 or null and null for a null day; the
    guard keeps ANSI division from failing.
    """
    w = Window.partitionBy("station_id")
    max_mm = F.max("rainfall_mm").over(w)
    pct = (F.when(F.col("rainfall_mm").isNull(), F.lit(None).cast("double"))
           .when(F.col("max_mm") > 0, F.col("rainfall_mm") / F.col("max_mm") * 100)
           .otherwise(F.lit(0.0)))
    return (recent.withColumn("max_mm", max_mm)
            .withColumn("pct", pct)
            .select("station_id", "rank", "date", "rainfall_mm", "max_mm", "pct"))


def daily_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station the median and 90th percentile of its daily totals.

    A bounded-memory sketch per station (rank error at most days/accuracy),
    so a station holding a large share of the rows still merges map-side.
    """
    v = F.col("rainfall_mm")
    vals = history.where(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return (vals.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("station_id", "days", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))
