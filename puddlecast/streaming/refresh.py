"""Streaming refresh: landed pulls in, a versioned history (and conditions) out.

Landed pulls arrive as Parquet files in a landing folder; one file holds one
or more whole pulls, each row one landed item with its pull's fields (a pull
without items lands as one row with ``item`` false).  A static request plan
(``pull_id, run_id, station_id``) says which pulls make up each refresh unit.

Each micro-batch, in ``foreachBatch``:

1. reduces its pulls to per-(pull, measure, day) statistics and writes them
   to a state folder keyed by batch id (rewriting a replayed batch), rows
   sorted by run, with a small index of the runs each batch holds (every
   ``compact_every`` batches the index so far is compacted into files sorted by run);
2. finds the units whose last pull landed in this batch, totals them and
   keeps the totals as that batch's state.  Only units with a pull in the
   batch can complete in it, so the request plan and the state are read for
   the batch's runs only, from the batches the index names: a batch costs
   its own runs, not the stream's whole past;
3. merges those totals into the newest history version, the newest unit
   winning each station-day (rows remember their unit), and publishes the
   result as version ``batch_id``.  Only the months the totals touch are
   read and rewritten; the version takes the other months' folders from
   the version before it;
4. with a model, rescores only the stations those units touched.

A version is published only after it is fully written, and a published
batch is never rewritten, so a restart from the checkpoint neither repeats
nor drops a unit and an interrupted batch leaves no visible trace.
Watermarks are not needed: completeness comes from the request plan, and
the merge is order-independent, so late landings never replace newer days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from puddlecast.operators import daily as D
from puddlecast.operators import features as FT
from puddlecast.operators import pulls as PL
from puddlecast.operators import scoring as S
from puddlecast.sources import history_store as HS
from puddlecast.sources.tables import SCHEMAS

PULL_COLUMNS = [c for c, _ in SCHEMAS["gauge_pulls"]]
LANDED_SCHEMA = ", ".join(
    [f"`{c}` {t}" for c, t in SCHEMAS["gauge_pulls"]]
    + ["`date_time` string", "`value` string", "`reading_uri` string", "`item` boolean"])

SOURCE_COLUMNS = ("src_pulled_at", "src_run_id")

# Batches between compactions of the run index into a few sorted files.
COMPACT_EVERY = 64


def landed_rows(pulls: DataFrame, readings: DataFrame) -> DataFrame:
    """Pulls and their items in the landing layout (one marker row for empty pulls)."""
    items = readings.drop("measure_id").withColumn("item", F.lit(True))
    # Each task holds its share of the pulls and lets the readings pass, without sorting them.
    return (pulls.hint("shuffle_hash").join(items, "pull_id", "left")
            .withColumn("item", F.coalesce("item", F.lit(False)))
            .select(*PULL_COLUMNS, "date_time", "value", "reading_uri", "item"))


class RefreshStream:
    """The batch function of the streaming refresh and its outputs."""

    def __init__(self, spark: SparkSession, root: str, requests: DataFrame, stored: DataFrame,
                 model: S.LinearModel | None = None,
                 before_publish: Callable[[int], None] | None = None,
                 compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.compact_every = compact_every
        self.root = root.rstrip("/")
        self.requests = requests.select("pull_id", "run_id", "station_id")
        self.stored = stored
        self.model = model
        self.before_publish = before_publish
        self.history = HS.HistoryStore(spark, f"{self.root}/history")
        self.conditions = HS.HistoryStore(spark, f"{self.root}/conditions")
        # Compacted run indexes, published by the last batch each covers.
        self.run_index = HS.HistoryStore(spark, f"{self.root}/state/run_index")

    # ---- state
    def _read_state(self, name: str, runs: DataFrame, batches: list[int]) -> DataFrame:
        """State rows of these runs, from the folders of these batches alone."""
        base = f"{self.root}/state/{name}"
        state = self.spark.read.option("basePath", base).parquet(*(f"{base}/batch_id={b}" for b in batches))
        return state.join(runs, "run_id", "left_semi")

    def _write_state(self, df: DataFrame, name: str, batch_id: int, by_run: bool = False) -> None:
        df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if by_run:
            # Rows of a run sit together, so Parquet statistics let reads
            # for other runs skip them.
            df = df.sortWithinPartitions("run_id")
        df.write.mode("overwrite").parquet(f"{self.root}/state/{name}/batch_id={batch_id}")

    def _run_index(self, upto: int) -> DataFrame:
        """``(run_id, batch_id)`` for every batch up to ``upto``.

        The newest compacted index covering at most ``upto`` is a few sorted files;
        the batches after it are read by path, so the listing stays short.
        """
        base = f"{self.root}/state/runs"
        rec = self.run_index.latest(before=upto + 1)
        compacted = None if rec is None else self.spark.read.parquet(rec.path).select("run_id", "batch_id")
        since = range(0 if rec is None else int(rec.version) + 1, upto + 1)
        if not since:
            return compacted
        recent = (self.spark.read.option("basePath", base)
                  .parquet(*[f"{base}/batch_id={b}" for b in since])
                  .select("run_id", "batch_id"))
        return recent if compacted is None else compacted.unionByName(recent)

    def _compact_run_index(self, batch_id: int) -> None:
        """Every ``compact_every`` batches, write the run index up to here as files sorted by run."""
        if (batch_id + 1) % self.compact_every or self.run_index.is_published(batch_id):
            return
        path = f"{self.root}/state/run_index/upto={batch_id}"
        # Each file holds a range of runs: Parquet statistics skip other runs' rows.
        (self._run_index(batch_id).repartitionByRange("run_id").sortWithinPartitions("run_id")
         .write.mode("overwrite").parquet(path))
        self.run_index.publish(batch_id, path, note=f"run index to batch {batch_id}")

    # ---- one micro-batch
    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        # The batch is read twice: for its pulls, and for its readings.
        self._write_state(batch.select(*PULL_COLUMNS).dropDuplicates(["pull_id"]), "pulls", batch_id, by_run=True)
        pulls = self._batch_state("pulls", batch_id)
        readings = batch.where(F.col("item")).select("pull_id", "measure_id", "date_time",
                                                     "value", "reading_uri")
        day_stats = PL.pull_day_stats(readings).join(pulls.select("pull_id", "run_id"), "pull_id")
        self._write_state(day_stats, "days", batch_id, by_run=True)
        self._write_state(pulls.select("run_id").distinct().coalesce(1), "runs", batch_id)
        self._compact_run_index(batch_id)

        # Only units with a pull in this batch can complete in it, so every
        # read below is limited to this batch's runs and to the batches that
        # hold state for them.
        runs = pulls.select("run_id").distinct()
        held = [r[0] for r in self._run_index(batch_id).join(runs, "run_id", "left_semi")
                .select("batch_id").distinct().collect()]
        requests = self.requests.join(runs, "run_id", "left_semi")
        landed = (self._read_state("pulls", runs, held)
                  .groupBy("pull_id").agg(F.min("batch_id").alias("first_batch")))
        plan = requests.join(landed, "pull_id", "left")
        units = (plan.groupBy("run_id", "station_id")
                 .agg(F.count(F.lit(1)).alias("expected"),
                      F.count("first_batch").alias("landed"),
                      F.max("first_batch").alias("done_batch"))
                 .where((F.col("expected") == F.col("landed"))
                        & (F.col("done_batch") == batch_id))
                 .select("run_id", "station_id"))
        done_pulls = requests.join(units, ["run_id", "station_id"], "left_semi").select("pull_id")
        unit_pulls = (self._read_state("pulls", runs, held).join(done_pulls, "pull_id", "left_semi")
                      .dropDuplicates(["pull_id"]).drop("batch_id"))
        day_stats = (self._read_state("days", runs, held).join(done_pulls, "pull_id", "left_semi")
                     .dropDuplicates(["pull_id", "measure_id", "day", "bad_text"]).drop("batch_id", "run_id"))
        self._write_state(D.unit_totals(unit_pulls, day_stats), "totals", batch_id)
        totals = self._batch_state("totals", batch_id)

        if self.history.is_published(batch_id):
            merged_version = batch_id
        else:
            merged_version = self._merge(totals, batch_id)
        if self.model is not None and not self.conditions.is_published(batch_id):
            if self._previous_conditions(batch_id) is None:
                touched = read_version(self.history.read(merged_version)).select("station_id").distinct()
            else:
                touched = totals.select("station_id").distinct()
            self._rescore(touched, merged_version, batch_id)

    def _merge(self, totals: DataFrame, batch_id: int) -> int:
        """Publish version ``batch_id``: the previous one with ``totals`` merged in.

        Only the months the totals touch are read, merged and rewritten; the
        store carries every other month over.  The first version starts from
        the stored history, which is not in the store, so it is written whole.
        """
        rec = self.history.latest(before=batch_id)
        if rec is None:
            months = None
            previous = self.stored.select(
                "station_id", "date", "rainfall_mm",
                F.lit(None).cast("timestamp_ntz").alias("src_pulled_at"),
                F.lit(None).cast("bigint").alias("src_run_id"))
        else:
            month = F.date_format("date", "yyyy-MM")
            months = [r[0] for r in totals.select(month).distinct().collect()]
            previous = read_version(self.history.read(int(rec.version), months=months))
        return self.history.write(merge_with_source(previous, totals), version=batch_id,
                                  note=f"stream batch {batch_id}",
                                  extra_columns=SOURCE_COLUMNS,
                                  before_publish=self.before_publish, months=months)

    def _batch_state(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/state/{name}/batch_id={batch_id}")

    def _previous_conditions(self, batch_id: int):
        return self.conditions.latest(before=batch_id)

    def _rescore(self, touched: DataFrame, version: int, batch_id: int) -> None:
        history = read_version(self.history.read(version)).select("station_id", "date", "rainfall_mm")
        recent = FT.newest_days(history.join(touched, "station_id", "left_semi"), max(FT.WINDOW_SIZES))
        rescored = S.score(FT.latest_features(recent), self.model)
        rec = self._previous_conditions(batch_id)
        cols = ["station_id", "date", "prediction", "prediction_label", *FT.FEATURES]
        current = rescored.select(*cols)
        if rec is not None:
            kept = (self.spark.read.parquet(rec.path).select(*cols)
                    .join(touched, "station_id", "left_anti"))
            current = kept.unionByName(current)
        path = self.conditions.version_path(batch_id)
        current.write.mode("overwrite").parquet(path)
        self.conditions.publish(batch_id, path, note=f"stream batch {batch_id}")


def read_version(df: DataFrame) -> DataFrame:
    """A published stream version: typed history rows with their source unit."""
    return df.select("station_id", F.to_date("date", "yyyy-MM-dd").alias("date"),
                     "rainfall_mm", "src_pulled_at", "src_run_id")


def merge_with_source(previous: DataFrame, totals: DataFrame) -> DataFrame:
    """Upsert unit totals into a history that remembers each day's source unit."""
    prev = previous.select(
        "station_id", "date", "rainfall_mm", "src_pulled_at", "src_run_id",
        F.struct(F.when(F.col("src_run_id").isNull(), 0).otherwise(1).alias("side"),
                 F.col("src_pulled_at").alias("p"), F.col("src_run_id").alias("r"),
                 F.col("rainfall_mm").alias("v")).alias("_rank"))
    new = totals.select(
        "station_id", "date", "rainfall_mm",
        F.col("pulled_at").alias("src_pulled_at"), F.col("run_id").alias("src_run_id"),
        F.struct(F.lit(1).alias("side"), F.col("pulled_at").alias("p"), F.col("run_id").alias("r"),
                 F.col("rainfall_mm").alias("v")).alias("_rank"))
    best = F.max_by(F.struct("rainfall_mm", "src_pulled_at", "src_run_id"), "_rank")
    return (prev.unionByName(new).groupBy("station_id", "date").agg(best.alias("_b"))
            .select("station_id", "date", "_b.*"))


def run_refresh_stream(spark: SparkSession, landing: str, checkpoint: str,
                       stream: RefreshStream, max_files_per_trigger: int = 8):
    """Drain the landing folder through ``stream`` (available-now trigger)."""
    source = (spark.readStream.schema(LANDED_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(f"{landing}/*"))
    query = (source.writeStream.foreachBatch(stream.process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def final_history(stream: RefreshStream) -> DataFrame:
    """The newest published history of a stream (the stored history if none)."""
    df = stream.history.read()
    if df is None:
        return stream.stored.select("station_id", "date", "rainfall_mm")
    return read_version(df).select("station_id", "date", "rainfall_mm")


def final_totals(spark: SparkSession, stream: RefreshStream) -> DataFrame:
    """All unit totals the stream computed, one row per unit and day."""
    try:
        return (spark.read.parquet(f"{stream.root}/state/totals")
                .select("run_id", "station_id", "date", "rainfall_mm", "pulled_at"))
    except AnalysisException:
        return spark.createDataFrame([], "run_id bigint, station_id string, date date, "
                                         "rainfall_mm double, pulled_at timestamp_ntz")


def final_conditions(stream: RefreshStream) -> DataFrame:
    df = stream.conditions.read()
    cols = ["station_id", "date", "prediction", "prediction_label", *FT.FEATURES]
    return df.select(*cols)


__all__ = ["RefreshStream", "run_refresh_stream", "landed_rows", "final_history",
           "final_totals", "final_conditions", "merge_with_source"]
