"""The stored daily history: tolerant loading, upserts and replays.

Stored rows are bound by column name.  A row whose ``date`` is not a real
``yyyy-MM-dd`` is dropped and reported.  When a (station_id, date) pair was
written more than once, the copy with the latest ``written_at`` wins; ties go
to the larger ``rainfall_mm``, nulls last.

Merges never join: both sides are unioned with a precedence and collapsed by
one ``max_by`` per station-day, which is a single shuffle with map-side
combining, whatever the skew of stations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from puddlecast.functions import parse as P
from puddlecast.sources.tables import conform

# A replaced day counts as changed when its total moves by more than this.
MOVED_MM = 1e-6

KEYS = ["station_id", "date"]
HISTORY_COLUMNS = "station_id string, date date, rainfall_mm double"


class LoadedHistory(NamedTuple):
    rows: DataFrame  # station_id, date, rainfall_mm: one row per station-day
    bad_dates: DataFrame  # the stored rows whose date text does not parse


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_COLUMNS)


def with_parsed_date(raw: DataFrame) -> DataFrame:
    """Stored rows bound by name, with ``date`` text parsed (``date_text`` kept)."""
    raw = conform(raw, "daily_history")
    return (raw.withColumnRenamed("date", "date_text")
            .withColumn("date", P.parse_iso_date(F.col("date_text"))))


def dedupe_history(rows: DataFrame) -> DataFrame:
    """One row per station-day: the latest ``written_at``, ties to the larger value."""
    winner = F.max(F.struct("written_at", "rainfall_mm"))
    return (rows.groupBy(*KEYS).agg(winner.alias("_w"))
            .select("station_id", "date", F.col("_w.rainfall_mm").alias("rainfall_mm")))


def conform_history(raw: DataFrame) -> LoadedHistory:
    """Apply the stored-history rules to a raw history DataFrame."""
    parsed = with_parsed_date(raw)
    bad = parsed.where(F.col("date").isNull()).drop("date").withColumnRenamed("date_text", "date")
    good = parsed.where(F.col("date").isNotNull())
    return LoadedHistory(dedupe_history(good), bad)


def read_raw_history(spark: SparkSession, path: str, strict: bool = False) -> DataFrame | None:
    """The stored rows at ``path``; None when nothing is stored there.

    ``strict`` turns a missing history into an error.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if strict:
            raise FileNotFoundError(f"no stored history at {path}") from exc
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def load_history(spark: SparkSession, path: str) -> LoadedHistory:
    """Tolerant read: a missing history is an empty table."""
    raw = read_raw_history(spark, path)
    if raw is None:
        empty = empty_history(spark)
        return LoadedHistory(empty, spark.createDataFrame([], "station_id string, date string, rainfall_mm double, rain_7d double, written_at timestamp_ntz"))
    return conform_history(raw)


def load_history_strict(spark: SparkSession, path: str) -> DataFrame:
    """Read for training and scoring: a missing or empty history is an error."""
    raw = read_raw_history(spark, path, strict=True)
    rows = conform_history(raw).rows
    if rows.isEmpty():
        raise ValueError(f"the stored history at {path} has no valid rows")
    return rows


# Precedence of the merge sides: stored rows lose to any incoming unit.
STORED, INCOMING = 0, 1


def _ranked(df: DataFrame, side: int) -> DataFrame:
    cols = set(df.columns)
    pulled = F.col("pulled_at") if "pulled_at" in cols else F.lit(None).cast("timestamp_ntz")
    run = F.col("run_id") if "run_id" in cols else F.lit(None).cast("bigint")
    return df.select("station_id", "date", "rainfall_mm",
                     F.struct(F.lit(side).alias("side"), pulled.alias("pulled_at"),
                              run.alias("run_id"),
                              F.col("rainfall_mm").alias("v")).alias("_rank"))


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming days replace stored days whole; other stored days stay.

    ``incoming`` may hold several units' totals for one day (with
    ``pulled_at`` and ``run_id``); the newest unit wins.  Output keys are
    unique.  Upserting the same incoming rows again changes nothing.
    """
    both = _ranked(stored, STORED).unionByName(_ranked(incoming, INCOMING))
    return (both.groupBy(*KEYS)
            .agg(F.max_by("rainfall_mm", "_rank").alias("rainfall_mm")))


def upsert_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per station: stored_rows, added, updated and merged_rows of an upsert."""
    keys = (stored.select(*KEYS, F.lit(True).alias("s"), F.lit(False).alias("i"))
            .unionByName(incoming.select(*KEYS, F.lit(False).alias("s"), F.lit(True).alias("i"))))
    per_day = keys.groupBy(*KEYS).agg(F.max("s").alias("s"), F.max("i").alias("i"))
    return (per_day.groupBy("station_id")
            .agg(F.count_if("s").alias("stored_rows"),
                 F.count_if(F.col("i") & ~F.col("s")).alias("added"),
                 F.count_if(F.col("i") & F.col("s")).alias("updated"))
            .withColumn("merged_rows", F.col("stored_rows") + F.col("added")))


def overlap(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Station-days held by both sides, with both values and whether they differ."""
    both = (stored.select(*KEYS, F.struct("rainfall_mm").alias("s"), F.lit(None).alias("i"))
            .unionByName(incoming.select(*KEYS, F.lit(None).alias("s"),
                                         F.struct("rainfall_mm").alias("i")),
                         allowMissingColumns=True))
    per_day = (both.groupBy(*KEYS)
               .agg(F.max("s").alias("s"), F.max("i").alias("i"))
               .where(F.col("s").isNotNull() & F.col("i").isNotNull()))
    return per_day.select(
        *KEYS,
        F.col("s.rainfall_mm").alias("stored_mm"),
        F.col("i.rainfall_mm").alias("incoming_mm"),
        (~F.col("s.rainfall_mm").eqNullSafe(F.col("i.rainfall_mm"))).alias("changed"))


def history_gaps(history: DataFrame) -> DataFrame:
    """Runs of missing calendar days between consecutive stored rows of a station."""
    from pyspark.sql import Window
    w = Window.partitionBy("station_id").orderBy("date")
    prev = F.lag("date").over(w)
    return (history.select("station_id", "date", prev.alias("prev"))
            .where(F.datediff("date", "prev") > 1)
            .select("station_id",
                    F.date_add("prev", 1).alias("gap_start"),
                    F.date_sub("date", 1).alias("gap_end"),
                    (F.datediff("date", "prev") - 1).cast("int").alias("missing_days")))


def moved(old: F.Column, new: F.Column) -> F.Column:
    """Whether a value moved by more than ``MOVED_MM``; NaN equals NaN, and null differs from any number."""
    return ~old.eqNullSafe(new) & F.coalesce(F.abs(new - old) > MOVED_MM, F.lit(True))


def refresh_log(stored: DataFrame, totals: DataFrame, checks: DataFrame) -> DataFrame:
    """What each refresh unit added, replaced and rejected when applied in order of request time.

    ``totals`` are unit daily totals, ``checks`` all pulls and whether each is
    ``accepted`` itself; one that is only left out with its unit is not rejected.
    A day counts as ``changed`` when its value moves by
    more than ``MOVED_MM``; NaN equals NaN, and null differs from any number.
    """
    earlier = Window.partitionBy("station_id", "date").orderBy("pulled_at", "run_id")
    held = stored.select("station_id", "date", F.struct("rainfall_mm").alias("held"))
    days = (totals.join(held, ["station_id", "date"], "left")
            .withColumn("before", F.coalesce(F.lag(F.struct("rainfall_mm")).over(earlier), "held")))
    change = moved(F.col("before.rainfall_mm"), F.col("rainfall_mm"))
    known = F.col("before").isNotNull()
    changes = days.groupBy("run_id", "station_id").agg(
        F.count_if(~known).alias("added"), F.count_if(known).alias("updated"), F.count_if(known & change).alias("changed"))
    units = checks.groupBy("run_id", "station_id").agg(
        F.max("pulled_at").alias("pulled_at"), F.count("*").alias("pulls"),
        F.count_if(~F.col("accepted")).alias("rejected"))
    return (units.join(changes, ["run_id", "station_id"], "left")
            .fillna(0, ["added", "updated", "changed"]))


def month_summary(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Per calendar month of a history version: its rows, those that ``batch`` gave, and its total."""
    given = batch.select("station_id", "date").distinct().withColumn("given", F.lit(True))
    return (history.join(given, ["station_id", "date"], "left")
            .groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count("*").alias("rows"), F.count("given").alias("batch_rows"),
                 F.sum(F.when(~F.isnan("rainfall_mm"), F.col("rainfall_mm"))).alias("total_mm"))
            .select("month", (F.col("batch_rows") > 0).alias("rewritten"), "rows", "batch_rows", "total_mm"))
