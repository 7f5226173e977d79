"""Pull windows and pull validation.

A pull is one request for one measure's readings.  Its requested window comes
from its mode: ``latest`` looks back ``days`` from the run's ``as_of``;
``historical`` spans ``start_date`` (default ``as_of`` - 90) to ``end_date``
(default ``as_of``).  Both ends are inclusive.

Validation decides which pulls a refresh may use.  Readings are scanned once
and collapsed to per-(pull, measure, day) statistics with map-side partial
aggregation, so even a measure polled every minute reaches the shuffle as one
row per day; every per-pull check is then computed from that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puddlecast.functions import parse as P

# Modes the service understands, matched exactly (case included).
VALID_MODES = ("latest", "historical")
# Look-back of a historical pull without a start date, in days.
HISTORICAL_LOOKBACK_DAYS = 90
# Rejection reasons in the order they are checked.
REJECT_REASONS = ("status", "mode", "truncated", "bad_time", "unit")


def with_window(pulls: DataFrame) -> DataFrame:
    """Add ``mode_ok``, ``window_start``, ``window_end`` and ``day_count``."""
    mode = F.col("mode")
    as_of = F.col("as_of")
    latest = mode == "latest"
    historical = mode == "historical"
    start_given = F.col("start_date").isNotNull()
    end_given = F.col("end_date").isNotNull()
    start_parsed = P.parse_iso_date(F.col("start_date"))
    end_parsed = P.parse_iso_date(F.col("end_date"))
    # A given date that does not parse voids the whole historical window.
    hist_ok = ((~start_given | start_parsed.isNotNull())
               & (~end_given | end_parsed.isNotNull()))
    hist_start = F.coalesce(start_parsed, F.date_sub(as_of, HISTORICAL_LOOKBACK_DAYS))
    hist_end = F.coalesce(end_parsed, as_of)
    start = (F.when(latest, F.date_sub(as_of, F.col("days")))
             .when(historical & hist_ok, hist_start))
    end = (F.when(latest & F.col("days").isNotNull(), as_of)
           .when(historical & hist_ok, hist_end))
    return (pulls
            .withColumn("mode_ok", F.coalesce(mode.isin(*VALID_MODES), F.lit(False)))
            .withColumn("window_start", start)
            .withColumn("window_end", F.when(start.isNotNull(), end))
            .withColumn("day_count",
                        (F.datediff(F.col("window_end"), F.col("window_start")) + 1)
                        .cast("int")))


def parsed_readings(readings: DataFrame) -> DataFrame:
    """Landed readings with ``ts``, ``malformed``, ``value_d`` and ``value_x``."""
    timed = (readings
             .withColumn("ts", P.parse_instant(F.col("date_time")))
             .withColumn("malformed", P.is_malformed_instant(F.col("date_time"), F.col("ts"))))
    return P.with_parsed_value(timed, "value")


def pull_day_stats(readings: DataFrame) -> DataFrame:
    """Per (pull_id, measure_id, day): row counts, bad times and exact-sum parts.

    ``day`` is the UTC date of a well-formed time, null for the rows without
    one.  ``valid`` counts rows with a time and a value (NaN included).  Rows
    with a malformed time are grouped by its text, ``bad_text``: they are rare,
    and all other rows keep fixed-width buffers (a hash aggregate).
    """
    r = parsed_readings(readings)
    valid = F.col("ts").isNotNull() & F.col("value_d").isNotNull()
    return (r.groupBy("pull_id", "measure_id", F.to_date("ts").alias("day"),
                      F.when(F.col("malformed"), F.col("date_time")).alias("bad_text"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("malformed")).alias("bad_times"),
                 F.count_if(valid).alias("valid"),
                 F.count_if(F.col("ts").isNotNull()
                            & (F.col("value_kind") == "numeric")).alias("numeric_ok"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 *P.exact_sum_parts(F.col("value_d"), F.col("value_x"), valid)))


def pull_stats(day_stats: DataFrame) -> DataFrame:
    """Per pull: landed rows, malformed times, the first of them in text order, and time span."""
    return (day_stats.groupBy("pull_id")
            .agg(F.sum("rows").alias("rows"),
                 F.sum("bad_times").alias("bad_times"),
                 F.min("bad_text").alias("first_bad"),
                 F.min("first_ts").alias("first_time"),
                 F.max("last_ts").alias("last_time")))


def pull_checks(pulls: DataFrame, day_stats: DataFrame, usable: str | None = None) -> DataFrame:
    """Every pull with its window, flags, first rejection reason and unit verdict.

    Flags: ``status_failed`` (http_status not 200), ``bad_mode``,
    ``truncated`` (landed rows reach item_limit), ``bad_time`` (a malformed
    time).  A unit (run_id, station_id) is used only if all its pulls pass;
    ``unit_ok`` says so and ``unit_pulled_at`` is the unit's latest request.
    When ``usable`` names a boolean column (a response check), it replaces
    the status check.  ``example`` is the first malformed time of pulls
    rejected for it.
    """
    stats = pull_stats(day_stats)
    p = with_window(pulls).join(stats, "pull_id", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    status_ok = F.col(usable) if usable else (F.col("http_status") == 200)
    status_failed = F.coalesce(~status_ok, F.lit(True))
    truncated = rows >= F.col("item_limit")
    bad_time = F.coalesce(F.col("bad_times"), F.lit(0)) > 0
    unit = Window.partitionBy("run_id", "station_id")
    p = (p.withColumn("rows", rows)
         .withColumn("status_failed", status_failed)
         .withColumn("bad_mode", ~F.col("mode_ok"))
         .withColumn("truncated", F.coalesce(truncated, F.lit(False)))
         .withColumn("bad_time", bad_time)
         .withColumn("accepted", ~(F.col("status_failed") | F.col("bad_mode")
                                   | F.col("truncated") | F.col("bad_time"))))
    return (p.withColumn("unit_ok", F.min("accepted").over(unit))
            .withColumn("unit_pulled_at", F.max("pulled_at").over(unit))
            .withColumn("reason",
                        F.when(F.col("status_failed"), F.lit("status"))
                        .when(F.col("bad_mode"), F.lit("mode"))
                        .when(F.col("truncated"), F.lit("truncated"))
                        .when(F.col("bad_time"), F.lit("bad_time"))
                        .when(~F.col("unit_ok"), F.lit("unit")))
            .withColumn("example", F.when(F.col("reason") == "bad_time", F.col("first_bad"))))


def rejected_pulls(checks: DataFrame) -> DataFrame:
    """Pulls a refresh rejects, with the first reason that applies."""
    return (checks.where(F.col("reason").isNotNull())
            .select("pull_id", "run_id", "station_id", "measure_id", "reason", "example"))
