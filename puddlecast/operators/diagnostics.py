"""Operational views of pulls and readings: what landed, what was cut, what is late.

All of them read the readings once and aggregate with map-side combining;
none gathers a measure's or a pull's rows into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puddlecast.functions import parse as P
from puddlecast.operators import daily as D
from puddlecast.operators import pulls as PL

# Readings whose texts one task compares, about.
READINGS_PER_TASK = 250_000


def valid_readings(readings: DataFrame) -> DataFrame:
    """Typed readings with a well-formed time and a value (NaN kept)."""
    r = PL.parsed_readings(readings)
    return (r.where(F.col("ts").isNotNull() & F.col("value_d").isNotNull())
            .select("pull_id", "measure_id", "ts", F.col("value_d").alias("value")))


def station_readings(pulls: DataFrame, readings: DataFrame, checks: DataFrame) -> DataFrame:
    """Typed readings of accepted pulls, every measure of a station kept.

    Each task holds its share of the pulls and lets the readings pass, so they
    are neither sorted nor kept in memory.
    """
    accepted = checks.where(F.col("accepted")).select("pull_id", "run_id", "station_id")
    return (valid_readings(readings).join(accepted.hint("shuffle_hash"), "pull_id")
            .select("run_id", "station_id", "measure_id", "ts", "value"))


def reading_value_profile(readings: DataFrame) -> DataFrame:
    """Per measure: how value texts parse, and the sum of the numeric ones."""
    kind = P.value_kind(F.col("value"))
    r = readings.withColumn("kind", kind)
    numeric = F.col("kind") == "numeric"
    value = P.parse_value(F.col("value"))
    exact = P.exact_value(F.col("value"))
    return (r.groupBy("measure_id")
            .agg(F.count_if(numeric).alias("numeric"),
                 F.count_if(F.col("kind") == "nan").alias("nan"),
                 F.count_if(F.col("kind") == "bad").alias("bad"),
                 F.count_if(F.col("kind") == "missing").alias("missing"),
                 *P.exact_sum_parts(value, exact, numeric))
            .select("measure_id", "numeric", "nan", "bad", "missing",
                    P.exact_sum_result().alias("value_sum")))


def malformed_times(readings: DataFrame) -> DataFrame:
    """Rows whose non-null time text is not a well-formed instant."""
    return (readings.where(P.is_malformed_instant(F.col("date_time")))
            .select("pull_id", "measure_id", "date_time", "reading_uri"))


def window_counts(pulls: DataFrame, day_stats: DataFrame) -> DataFrame:
    """Per pull with a valid window: rows inside, outside and without a day."""
    w = (PL.with_window(pulls)
         .where(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
         .select("pull_id", "window_start", "window_end"))
    day = F.col("day")
    inside = day.between(F.col("window_start"), F.col("window_end"))
    return (day_stats.join(w, "pull_id")
            .groupBy("pull_id")
            .agg(F.sum(F.when(inside, F.col("rows")).otherwise(0)).alias("inside"),
                 F.sum(F.when(day.isNotNull() & ~inside, F.col("rows")).otherwise(0)).alias("outside"),
                 F.sum(F.when(day.isNull(), F.col("rows")).otherwise(0)).alias("no_day")))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Per pull: items landed more than once, extra rows and disagreeing repeats.

    Distinct (time, value) variants are counted per item with hash
    aggregates on the texts themselves (null equal to null, exact
    comparison), so no sort of the readings is needed.  A pull holds at most
    one page of items, so all three counts share one shuffle by pull.  A task
    keeps its readings' texts in memory, so the readings are counted first and
    dealt to as many tasks as they need.
    """
    tasks = readings.count() // READINGS_PER_TASK + 1
    variants = (readings.select("pull_id", "reading_uri", "date_time", "value").repartition(tasks, "pull_id")
                .groupBy("pull_id", "reading_uri", "date_time", "value")
                .agg(F.count(F.lit(1)).alias("n")))
    items = (variants.groupBy("pull_id", "reading_uri")
             .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))
             .where(F.col("n") >= 2))
    return (items.groupBy("pull_id")
            .agg(F.count(F.lit(1)).alias("repeated_items"),
                 F.sum(F.col("n") - 1).alias("extra_rows"),
                 F.count_if(F.col("variants") > 1).alias("conflicting")))


def truncated_pulls(checks: DataFrame) -> DataFrame:
    """Pulls whose landed rows reach the item limit, with the span they cover."""
    return (checks.where(F.col("truncated"))
            .select("pull_id", "station_id", "measure_id", "rows", "first_time", "last_time"))


def _epoch_micros(ts: F.Column) -> F.Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970-01-01 00:00, free of any time zone."""
    epoch = F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


SAME_HOUR = ["measure_id", "hour"]


def _joined_by(keys: list[str]) -> list[F.Column]:
    """Equality of ``keys`` with the other side's columns of the same names after an underscore, null with null."""
    return [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]


def _out_of_order(pulls: DataFrame) -> DataFrame:
    """The pulls that overtook another one of their measure or were overtaken.

    A pull was overtaken when the newest request that landed before it is newer
    than its own, and overtook one when the oldest that landed after it is older.
    Each landing hour gives its newest and oldest request to the hours around it.
    """
    by_hour = Window.partitionBy("measure_id").orderBy("hour")
    hours = (pulls.groupBy(*SAME_HOUR).agg(F.max("asked").alias("newest"), F.min("asked").alias("oldest"))
             .select(*[F.col(c).alias(f"_{c}") for c in SAME_HOUR],
                     F.max("newest").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("newest_before"),
                     F.min("oldest").over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("oldest_after")))
    within = Window.partitionBy(*SAME_HOUR).orderBy("landed")
    newest = F.max("asked").over(within.rangeBetween(Window.unboundedPreceding, -1))
    oldest = F.min("asked").over(within.rangeBetween(1, Window.unboundedFollowing))
    return (pulls.withColumns({"newest": newest, "oldest": oldest})
            .join(hours.hint("merge"), _joined_by(SAME_HOUR))
            .where((F.greatest("newest", "newest_before") > F.col("asked"))
                   | (F.least("oldest", "oldest_after") < F.col("asked")))
            .select(*pulls.columns))


def late_landings(pulls: DataFrame) -> DataFrame:
    """Pulls that landed after a newer pull of the same measure had landed.

    Only pulls that landed out of order are counted.  Two request times, as
    whole microseconds, first differ in one binary digit.  So each of these
    pulls enters one group per digit: its measure, the digit
    and the digits above it.  There a pull with a 0 is overtaken by those with
    a 1 that landed earlier, which a running count gives.  Every pair meets in
    exactly one group, and the work grows with the number of pulls, not of
    pairs.  Pulls are only sorted within their landing hour; earlier hours add
    one count each, so a measure with many pulls is spread over many tasks.
    Request times must lie between 1970 and 2112.
    """
    timed = (pulls.select("pull_id", "measure_id", "pulled_at", "landed_at",
                          _epoch_micros(F.col("pulled_at")).alias("asked"),
                          _epoch_micros(F.col("landed_at")).alias("landed"))
             .withColumn("hour", F.floor(F.col("landed") / 3_600_000_000)))
    placed = (_out_of_order(timed)
              .withColumn("digit", F.explode(F.sequence(F.lit(0), F.lit(51))))
              .withColumn("above", F.expr("shiftright(asked, digit + 1)"))
              .withColumn("newer", F.expr("shiftright(asked, digit) & 1")))
    group = ["measure_id", "digit", "above"]
    hours_before = Window.partitionBy(*group).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (placed.groupBy(*group, "hour").agg(F.sum("newer").alias("n"))
             .select(*[F.col(c).alias(f"_{c}") for c in (*group, "hour")],
                     F.sum("n").over(hours_before).alias("before")))
    earlier = (Window.partitionBy(*group, "hour").orderBy("landed")
               .rangeBetween(Window.unboundedPreceding, -1))
    delay = F.timestamp_diff("MICROSECOND", F.col("pulled_at"), F.col("landed_at"))
    return (placed.withColumn("within", F.sum("newer").over(earlier))
            .where(F.col("newer") == 0)
            .join(hours.where(F.col("before").isNotNull()).hint("merge"), _joined_by([*group, "hour"]), "left")
            .withColumn("overtaken_by", F.coalesce("within", F.lit(0)) + F.coalesce("before", F.lit(0)))
            .where(F.col("overtaken_by") > 0)
            .groupBy("pull_id", "measure_id", "pulled_at", "landed_at")
            .agg(F.sum("overtaken_by").alias("overtaken_by"))
            .select("pull_id", "measure_id", "pulled_at", "landed_at",
                    F.floor(delay / 1_000_000).cast("bigint").alias("delay_s"), "overtaken_by"))


def measure_ranges(day_stats: DataFrame) -> DataFrame:
    """Per measure: earliest and latest reading date and rows with a good time."""
    return (day_stats.where(F.col("day").isNotNull())
            .groupBy("measure_id")
            .agg(F.min("day").alias("earliest"), F.max("day").alias("latest"),
                 F.sum("rows").alias("readings")))


def available_range(measures: DataFrame, day_stats: DataFrame) -> DataFrame:
    """Each rainfall measure's reading date range over all landed readings."""
    rain = measures.where(F.col("parameter") == "rainfall").select("measure_id", "station_id")
    return (rain.join(measure_ranges(day_stats), "measure_id", "left")
            .select("measure_id", "station_id", "earliest", "latest",
                    F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings")))


def coverage_check(pulls: DataFrame, day_stats: DataFrame) -> DataFrame:
    """For pulls with nothing usable in their window: before or after the measure's range?"""
    w = PL.with_window(pulls).where(F.col("mode_ok"))
    inside = F.col("day").between(F.col("window_start"), F.col("window_end"))
    usable = (day_stats.join(w.select("pull_id", "window_start", "window_end"), "pull_id")
              .where(inside & (F.col("numeric_ok") > 0))
              .select("pull_id").distinct())
    ranges = measure_ranges(day_stats).select("measure_id", "earliest", "latest")
    empty = w.join(usable, "pull_id", "left_anti")
    return (empty.join(ranges, "measure_id", "left")
            .select("pull_id", "station_id", "window_start", "window_end", "earliest", "latest",
                    (F.col("window_start") < F.col("earliest")).alias("starts_before"),
                    (F.col("window_end") > F.col("latest")).alias("ends_after")))


def approx_instants(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per measure: a sketch estimate of distinct well-formed instants, and exact rows."""
    good = readings.where(P.parse_instant(F.col("date_time")).isNotNull())
    return (good.groupBy("measure_id")
            .agg(F.approx_count_distinct("date_time", rsd).cast("bigint").alias("instants"),
                 F.count(F.lit(1)).alias("rows")))


def station_activity(pulls: DataFrame, totals: DataFrame) -> DataFrame:
    """Per station: pull span, distinct runs and unit-total day span."""
    per_pull = (pulls.groupBy("station_id")
                .agg(F.min("pulled_at").alias("first_pull"), F.max("pulled_at").alias("last_pull"),
                     F.count_distinct("run_id").alias("runs")))
    days = (totals.groupBy("station_id")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day")))
    return per_pull.join(days, "station_id", "left")


def correction_audit(totals: DataFrame) -> DataFrame:
    """Station-days whose total changed between units, in order of recency."""
    w = Window.partitionBy("station_id", "date").orderBy("pulled_at", "run_id")
    prev = F.lag("rainfall_mm").over(w)
    first_row = F.row_number().over(w) == 1
    changed = F.when(first_row, F.lit(0)).when(~prev.eqNullSafe(F.col("rainfall_mm")), 1).otherwise(0)
    order = D.unit_order()
    return (totals.withColumn("_changed", changed).withColumn("_order", order)
            .groupBy("station_id", "date")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.min_by("rainfall_mm", "_order").alias("first_mm"),
                 F.max_by("rainfall_mm", "_order").alias("last_mm"),
                 F.sum("_changed").cast("bigint").alias("changes"))
            .where((F.col("units") >= 2) & (F.col("changes") > 0)))


def double_measure_days(measure_days: DataFrame) -> DataFrame:
    """Unit-days summed over two or more measures, with each measure's share."""
    w = Window.partitionBy("run_id", "station_id", "date")
    unit = measure_days.withColumns({
        "_measures": F.count(F.lit(1)).over(w),
        "_u_exact_sum": F.try_sum("_exact_sum").over(w),
        "_u_dbl": F.sum("_dbl_sum").over(w),
        "_u_nan": F.max("_any_nan").over(w),
        "_u_exact": F.min(F.col("_all_exact") & F.col("_exact_sum").isNotNull()).over(w),
    })
    unit_mm = (F.when(F.col("_u_nan"), F.lit(float("nan")))
               .when(F.col("_u_exact") & F.col("_u_exact_sum").isNotNull(),
                     F.col("_u_exact_sum").cast("double") / F.lit(float(P.EXACT_SCALE)))
               .otherwise(F.col("_u_dbl")))
    return (unit.where(F.col("_measures") >= 2)
            .select("run_id", "station_id", "date", "measure_id", "mm", unit_mm.alias("unit_mm")))


def pull_status_summary(checks: DataFrame) -> DataFrame:
    """Per run: pulls attempted and how many carry each flag, and accepted."""
    return (checks.groupBy("run_id")
            .agg(F.max("as_of").alias("as_of"),
                 F.count(F.lit(1)).alias("pulls"),
                 F.count_if("status_failed").alias("status_failed"),
                 F.count_if("bad_mode").alias("bad_mode"),
                 F.count_if("truncated").alias("truncated"),
                 F.count_if("bad_time").alias("bad_time"),
                 F.count_if("accepted").alias("accepted")))


# Station listing address of the gauge service, by station id.
LISTING_URL = "http://hydro.example.org/id/stations/{station}/measures?parameter=rainfall&_limit=10000"


def listing_url(station: F.Column) -> F.Column:
    before, after = LISTING_URL.split("{station}")
    return F.concat(F.lit(before), station, F.lit(after))


def readings_url(measure: F.Column, start: F.Column, end: F.Column, limit: F.Column) -> F.Column:
    """The request address of a measure's readings from one date to another."""
    return F.concat(measure, F.lit("/readings?startdate="), F.date_format(start, "yyyy-MM-dd"),
                    F.lit("&enddate="), F.date_format(end, "yyyy-MM-dd"),
                    F.lit("&_limit="), limit.cast("string"), F.lit("&_sorted"))


def measure_urls(pulls: DataFrame) -> DataFrame:
    """The readings request address of each pull with a valid mode, and its listing."""
    w = PL.with_window(pulls).where(F.col("mode_ok"))
    url = readings_url(F.col("measure_id"), F.col("window_start"), F.col("window_end"), F.col("item_limit"))
    return w.select("pull_id", url.alias("url"), listing_url(F.col("station_id")).alias("listing_url"))


def stations_without_measures(stations: DataFrame, measures: DataFrame) -> DataFrame:
    """Catalogued stations with no rainfall measure, and their other measures."""
    rain = measures.where(F.col("parameter") == "rainfall").select("station_id")
    others = (measures.where(~F.col("parameter").eqNullSafe(F.lit("rainfall")))
              .groupBy("station_id").agg(F.count(F.lit(1)).alias("other_measures")))
    return (stations.join(rain, "station_id", "left_anti")
            .join(others, "station_id", "left")
            .select("station_id", "status",
                    F.coalesce(F.col("other_measures"), F.lit(0)).cast("bigint").alias("other_measures")))


def repull_ranges(checks: DataFrame, ranges: DataFrame, totals: DataFrame) -> DataFrame:
    """Unbroken date ranges to pull again, per station.

    A day is due when a rejected pull asked for it, the station's measures have
    readings around it (``ranges``, from :func:`available_range`), and no unit
    requested later has a total for it.  ``pulls`` counts the rejected pulls
    that ask for any day of the range.
    """
    spans = (ranges.groupBy("station_id").agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest")))
    first, last = F.greatest("window_start", "earliest"), F.least("window_end", "latest")
    asked = (checks.where(F.col("reason").isNotNull() & F.col("window_start").isNotNull()
                          & F.col("window_end").isNotNull())
             .join(spans.where(F.col("earliest").isNotNull()), "station_id")
             .where(first <= last)
             .select("station_id", "pull_id", "pulled_at", F.explode(F.sequence(first, last)).alias("date")))
    supplied = totals.groupBy("station_id", "date").agg(F.max("pulled_at").alias("supplied_at"))
    due = (asked.join(supplied, ["station_id", "date"], "left")
           .where(F.col("supplied_at").isNull() | (F.col("supplied_at") <= F.col("pulled_at")))
           .select("station_id", "date", "pull_id"))
    # Days in a row keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("date"))
    runs = due.select("station_id", "date").distinct().withColumn("run", F.date_sub("date", rank))
    return (due.join(runs, ["station_id", "date"]).groupBy("station_id", "run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count_distinct("pull_id").alias("pulls"))
            .select("station_id", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).alias("days"), "pulls"))
