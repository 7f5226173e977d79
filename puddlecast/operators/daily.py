"""Daily totals per refresh unit and newest-unit selection.

A refresh unit is one run's pulls of one station (``run_id``, ``station_id``).
Its daily total sums every counting reading of all the station's measures on
one UTC day: readings of accepted pulls, with a well-formed time and a value,
whose day lies inside their pull's window.  Totals are exact decimal sums of
the decimal texts, rounded once to double, so they never depend on the order
in which Spark adds partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puddlecast.functions import parse as P
from puddlecast.operators import pulls as PL


def counting_pull_days(day_stats: DataFrame, checks: DataFrame) -> DataFrame:
    """Per (pull, measure, day) of a used unit: the counting readings' parts."""
    used = (checks.where(F.col("unit_ok"))
            .select("pull_id", "run_id", "station_id", "window_start", "window_end",
                    "unit_pulled_at"))
    return (day_stats.where(F.col("valid") > 0)
            .join(used, "pull_id")
            .where(F.col("day").between(F.col("window_start"), F.col("window_end"))))


def totals_from(day_stats: DataFrame, checks: DataFrame) -> DataFrame:
    """Unit daily totals from per-pull-day statistics and pull checks."""
    days = counting_pull_days(day_stats, checks)
    return (days.groupBy("run_id", "station_id", F.col("day").alias("date"))
            .agg(*P.combine_exact_sum(), F.max("unit_pulled_at").alias("pulled_at"))
            .select("run_id", "station_id", "date",
                    P.exact_sum_result().alias("rainfall_mm"), "pulled_at"))


def unit_totals(pulls: DataFrame, day_stats: DataFrame, usable: str | None = None) -> DataFrame:
    """Unit daily totals with a single pass over the per-pull-day statistics.

    Checks that need no readings (status, mode, a non-positive item limit)
    are decided per unit from the pulls alone.  Checks that need readings
    (page cut at the limit, malformed times) are windows over the pull-day
    rows, partitioned by unit, so the readings are scanned once and each
    unit's handful of pull-days is shuffled once.  The result equals
    :func:`totals_from` with :func:`pulls.pull_checks`.
    """
    p = PL.with_window(pulls)
    status_ok = F.col(usable) if usable else (F.col("http_status") == 200)
    meta_ok = (F.coalesce(status_ok, F.lit(False)) & F.col("mode_ok")
               & F.coalesce(F.col("item_limit") > 0, F.lit(False)))
    units = (p.groupBy("run_id", "station_id")
             .agg(F.min(meta_ok).alias("meta_ok"), F.max("pulled_at").alias("unit_pulled_at")))
    days = (day_stats.join(p.select("pull_id", "run_id", "station_id", "item_limit",
                                    "window_start", "window_end"), "pull_id")
            .repartition("run_id", "station_id"))
    pull = Window.partitionBy("run_id", "station_id", "pull_id")
    unit = Window.partitionBy("run_id", "station_id")
    pull_ok = ((F.sum("rows").over(pull) < F.col("item_limit"))
               & (F.sum("bad_times").over(pull) == 0))
    days = (days.withColumn("_pull_ok", F.coalesce(pull_ok, F.lit(False)))
            .withColumn("_rows_ok", F.min("_pull_ok").over(unit)))
    counting = (days.where(F.col("_rows_ok") & (F.col("valid") > 0)
                           & F.col("day").between(F.col("window_start"), F.col("window_end")))
                .join(units.where(F.col("meta_ok")), ["run_id", "station_id"]))
    return (counting.groupBy("run_id", "station_id", F.col("day").alias("date"))
            .agg(*P.combine_exact_sum(), F.max("unit_pulled_at").alias("pulled_at"))
            .select("run_id", "station_id", "date",
                    P.exact_sum_result().alias("rainfall_mm"), "pulled_at"))


def unit_daily_totals(pulls: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per used unit and UTC day: run_id, station_id, date, rainfall_mm, pulled_at."""
    return unit_totals(pulls, PL.pull_day_stats(readings))


def measure_day_totals(day_stats: DataFrame, checks: DataFrame) -> DataFrame:
    """Per (run_id, station_id, date, measure_id): the measure's counting sum."""
    days = counting_pull_days(day_stats, checks)
    return (days.groupBy("run_id", "station_id", F.col("day").alias("date"), "measure_id")
            .agg(*P.combine_exact_sum())
            .select("run_id", "station_id", "date", "measure_id",
                    P.exact_sum_result().alias("mm"), *P.EXACT_PARTS))


def unit_order() -> F.Column:
    """Recency of a unit: later ``pulled_at`` first, then the larger ``run_id``."""
    return F.struct(F.col("pulled_at"), F.col("run_id"))


def keep_last_unit(totals: DataFrame) -> DataFrame:
    """Per (station_id, date) the total of the newest unit having that day.

    ``max_by`` over the recency struct is a partial aggregate, so a busy
    station-day is combined map-side and the survivor never depends on read
    order.
    """
    newest = F.max_by(F.struct("rainfall_mm", "run_id", "pulled_at"), unit_order())
    return (totals.groupBy("station_id", "date")
            .agg(newest.alias("_n"))
            .select("station_id", "date",
                    F.col("_n.run_id").alias("run_id"),
                    F.col("_n.pulled_at").alias("pulled_at"),
                    F.col("_n.rainfall_mm").alias("rainfall_mm")))
